WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week,
           date_trunc('week', min(day) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort_week) // 7))::INT AS week_no
    FROM visits GROUP BY cohort_week
)
SELECT g.cohort_week, week_no, cohort_size, count(user_id) AS active, count(user_id) / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.cohort_week = g.cohort_week AND v.week = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_size
