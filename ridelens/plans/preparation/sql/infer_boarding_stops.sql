SELECT session_id, user_id, route, start_date, start_time, boarding_stop FROM ${matched_taps}
