WITH files AS (
    SELECT file_id, nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) AS copy_of FROM tap_files
)
SELECT
    file_id,
    coalesce(bool_or(header_ok), false) AS header_ok,
    count(*) FILTER (line_number > 1) AS data_lines,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    min(start_date) FILTER (outcome = 'accepted') AS first_date,
    max(start_date) FILTER (outcome = 'accepted') AS last_date,
    copy_of
FROM files LEFT JOIN ${tap_file_lines} USING (file_id)
GROUP BY file_id, copy_of
