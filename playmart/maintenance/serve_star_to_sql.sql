WITH months AS (
    SELECT DISTINCT date_trunc('month', file_day)::DATE AS batch_month FROM log
), known AS (
    SELECT DISTINCT batch_month, user_id FROM (
        SELECT batch_month, user_id, page FROM months JOIN log ON file_day <= last_day(batch_month)
        QUALIFY ts = max(ts) OVER (PARTITION BY batch_month, user_id)
    ) WHERE page = 'NextSong'
)
SELECT m.batch_month, level, count(*) AS plays, count(DISTINCT f.user_id) AS listeners,
       count(DISTINCT k.user_id) AS known_listeners, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) FILTER (artist_id IN (SELECT id FROM artists)) AS artists, count(DISTINCT day) AS days
FROM months m JOIN facts f ON file_day <= last_day(m.batch_month)
LEFT JOIN known k ON k.batch_month = m.batch_month AND k.user_id = f.user_id
GROUP BY ALL
