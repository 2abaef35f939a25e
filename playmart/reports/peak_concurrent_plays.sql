WITH running AS (
    SELECT second, count(*) AS n
    FROM (SELECT unnest(range(ts, ts + seconds)) AS second FROM plays
        WHERE ts IS NOT NULL AND seconds BETWEEN 1 AND 86400)
    GROUP BY second
)
SELECT make_timestamp(second // 3600 * 3600000000) AS hour_start, max(n) AS peak,
       make_timestamp(first(second ORDER BY n DESC, second) * 1000000) AS peak_at, sum(n)::BIGINT AS play_seconds
FROM running GROUP BY 1
