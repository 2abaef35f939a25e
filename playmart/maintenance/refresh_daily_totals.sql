SELECT *, CASE plays_before WHEN 0 THEN 'added' WHEN plays THEN 'kept' ELSE 'replaced' END AS state
FROM (
    SELECT day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           coalesce(sum(length), 0)::DECIMAL(28, 5) AS seconds,
           count(*) FILTER (file_day < DATE '2021-01-01') AS plays_before
    FROM plays WHERE ts IS NOT NULL GROUP BY day
)
