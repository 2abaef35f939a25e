WITH used AS (
    SELECT * FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
), favourites AS (
    SELECT user_id, artist AS top_artist FROM used WHERE artist IS NOT NULL GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT day) AS active_days,
       count(DISTINCT session_id) AS sessions, count(DISTINCT artist) AS artists,
       coalesce(sum(length), 0)::DECIMAL(28, 5) AS seconds, top_artist, min(at_time) AS first_play,
       max(at_time) AS last_play,
       make_timestamp(1000 * min(registration) FILTER (registration BETWEEN 0 AND 253402300799999)) AS registered_at
FROM used LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_artist
