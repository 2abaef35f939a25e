SELECT user_id, session_id, min(at_time) AS start_time, max(at_time) AS end_time, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT (artist, song)) FILTER (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS tracks,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0)::DECIMAL(28, 5) AS seconds,
       list(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM log WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, session_id
