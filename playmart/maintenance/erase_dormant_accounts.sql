WITH dormant AS (
    SELECT user_id FROM log WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(at_time) < TIMESTAMP '2021-01-01'
), stored AS (
    SELECT 'stg_events' AS table_name, user_id FROM log
    UNION ALL SELECT 'users', id FROM users
    UNION ALL SELECT 'songplays', user_id FROM facts
), counted AS (
    SELECT table_name, count(*) AS rows_before, count(*) - count(dormant.user_id) AS rows_after,
           count(DISTINCT dormant.user_id) AS accounts_erased
    FROM stored LEFT JOIN dormant ON stored.user_id = dormant.user_id GROUP BY table_name
    UNION ALL
    SELECT 'time', count(DISTINCT ts), count(DISTINCT ts) FILTER (dormant.user_id IS NULL), 0
    FROM plays LEFT JOIN dormant ON plays.user_id = dormant.user_id
)
SELECT table_name, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
       coalesce(accounts_erased, 0) AS accounts_erased
FROM (VALUES ('stg_events'), ('time'), ('users'), ('songplays')) AS tables (table_name)
LEFT JOIN counted USING (table_name)
