WITH events AS (
    SELECT DISTINCT session_id, user_id, CASE WHEN item_in_session >= 0 THEN item_in_session END AS place,
           ts, day, page, song
    FROM log
), owners AS (
    SELECT DISTINCT session_id, user_id AS owner FROM events WHERE user_id IS NOT NULL
), sessions AS (
    SELECT min(day) AS day, count(DISTINCT place) + count(*) - count(place) AS arrived,
           greatest(max(place)::BIGINT + 1, arrived) AS sent
    FROM events LEFT JOIN owners USING (session_id)
    WHERE session_id IS NOT NULL AND (user_id IS NULL OR user_id = owner)
    GROUP BY session_id, owner
)
SELECT day, count(sent) AS sessions, count(*) FILTER (arrived < sent) AS sessions_with_gaps,
       coalesce(sum(sent - arrived), 0)::BIGINT AS lost_events, sum(sent - arrived) / sum(sent) AS loss_rate,
       count(*) - count(sent) AS unplaced_events
FROM (FROM sessions UNION ALL SELECT day, NULL, NULL FROM events WHERE session_id IS NULL)
GROUP BY day
