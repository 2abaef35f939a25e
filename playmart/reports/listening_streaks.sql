WITH runs AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days
    FROM (
        SELECT DISTINCT user_id, day, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
        FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
    )
    GROUP BY user_id, run
)
SELECT user_id, count(*)::INT AS streaks, max(days)::INT AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start, coalesce(max(pause), 0)::INT AS longest_break
FROM (SELECT *, first_day - lag(last_day) OVER (PARTITION BY user_id ORDER BY first_day) - 1 AS pause FROM runs)
GROUP BY user_id
