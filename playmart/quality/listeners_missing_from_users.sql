SELECT user_id, plays, last_seen, last_page
FROM (SELECT user_id, count(*) AS plays FROM plays WHERE admitted GROUP BY user_id)
JOIN (SELECT user_id, max(at_time) AS last_seen, min(page) AS last_page FROM last_events
    GROUP BY user_id) USING (user_id)
WHERE user_id NOT IN (SELECT id FROM users)
