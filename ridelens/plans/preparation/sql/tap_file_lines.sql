-- Every non-empty line of every delivered file, numbered from 1, with its fields parsed and its outcome.
WITH files AS (
    SELECT file_id, list_filter(
        string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
    ) AS lines
    FROM tap_files
), lines AS (
    SELECT
        file_id,
        lines[1] = 'ObjectId,Session_ID,User_ID,Route,Start_Date,Start_Time' AS header_ok,
        generate_subscripts(lines, 1) AS line_number,
        ',' || unnest(lines) AS line
    FROM files
), split AS (
    SELECT *, regexp_full_match(line, '(,("([^"]|"")*"|[^",]*)){6}') AS well_formed, list_transform(
        regexp_extract_all(line, ',("([^"]|"")*"|[^",]*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM lines
), typed AS (
    SELECT
        *,
        if(regexp_full_match(fields[1], '\d+'), try_cast(fields[1] AS BIGINT), NULL) AS object_id,
        if(regexp_full_match(fields[2], '\d+'), try_cast(fields[2] AS BIGINT), NULL) AS session_id,
        if(regexp_full_match(fields[3], '\d+'), try_cast(fields[3] AS BIGINT), NULL) AS user_id,
        fields[4] AS route,
        CASE WHEN regexp_full_match(fields[5], '(?s) *\d{4}(-\d\d-\d\d|/\d\d/\d\d)( .*)?')
                AND trim(fields[5], ' ') NOT LIKE '0000%'
            THEN try_cast(replace(left(trim(fields[5], ' '), 10), '/', '-') AS DATE)
        END AS start_date,
        CASE WHEN regexp_full_match(fields[6], ' *([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
            THEN epoch(try_cast(trim(fields[6], ' ') AS TIME))::INT
        END AS start_time
    FROM split
)
SELECT
    file_id, header_ok, line_number, object_id, session_id, user_id, route, start_date, start_time,
    CASE
        WHEN line_number = 1 OR NOT header_ok THEN NULL
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN list_count(fields)
            > list_count([object_id, session_id, user_id, length(route), day(start_date), start_time])
            THEN 'bad_value'
        ELSE 'accepted'
    END AS outcome
FROM typed
