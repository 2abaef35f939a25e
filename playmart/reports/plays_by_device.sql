SELECT date_trunc('month', day)::DATE AS month,
       coalesce(nullif(lower(trim(regexp_extract(user_agent, '\(([^;)]*)', 1), ' ')), ''), 'unknown') AS device,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT user_id) FILTER (page = 'NextSong') AS listeners,
       count(*) FILTER (page = 'Error') / count(*) AS error_rate
FROM log WHERE ts IS NOT NULL GROUP BY 1, 2
