WITH visits AS (
    SELECT DISTINCT user_id, day AS played, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(played), max(played), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day, count(*) FILTER (played = day) AS active_1d, count(DISTINCT user_id) FILTER (played > day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d, count(*) FILTER (played = day AND first_day = day) AS new_listeners
FROM calendar LEFT JOIN visits ON played BETWEEN day - 27 AND day
GROUP BY day
