SELECT session_id, item_in_session, page, at_time AS event_time, CASE WHEN candidates = 1 THEN candidate END AS user_id,
       CASE WHEN candidates = 1 THEN 'attributed' WHEN candidates > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome
FROM log
LEFT JOIN (
    SELECT session_id, count(DISTINCT user_id) AS candidates, max(user_id) AS candidate FROM log GROUP BY session_id
) USING (session_id)
WHERE log.user_id IS NULL
