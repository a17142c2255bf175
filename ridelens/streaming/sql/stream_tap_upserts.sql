SELECT
    object_id, session_id, user_id, route, start_date, start_time, update_id,
    count(*) OVER (PARTITION BY object_id) AS versions
FROM tap_updates
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY received_at DESC, update_id DESC) = 1
