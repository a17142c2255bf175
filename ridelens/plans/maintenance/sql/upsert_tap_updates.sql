SELECT
    object_id, session_id, user_id, route, start_date, start_time, update_id,
    if(object_id IN (SELECT object_id FROM fare_taps), 'updated', 'inserted') AS action
FROM ${stream_tap_upserts}
UNION ALL
SELECT object_id, session_id, user_id, route, start_date, start_time, NULL, 'untouched'
FROM fare_taps
WHERE object_id NOT IN (SELECT object_id FROM tap_updates)
