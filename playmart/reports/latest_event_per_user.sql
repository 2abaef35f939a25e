SELECT user_id, at_time AS event_time, page, level, session_id, item_in_session FROM last_events
