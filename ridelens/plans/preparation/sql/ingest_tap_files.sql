SELECT file_id, object_id, session_id, user_id, route, start_date, start_time
FROM ${tap_file_lines}
WHERE outcome = 'accepted'
