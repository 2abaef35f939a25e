WITH levels AS (
    SELECT user_id, at_time, max(level) AS level FROM log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY at_time)
)
SELECT user_id, (row_number() OVER by_user)::INT AS version, level, at_time AS valid_from,
       lead(at_time) OVER by_user AS valid_to, lead(at_time) OVER by_user IS NULL AS is_current
FROM changes
WINDOW by_user AS (PARTITION BY user_id ORDER BY at_time)
