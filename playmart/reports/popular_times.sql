SELECT CASE WHEN weekday IS NULL THEN 'hour' WHEN hour IS NULL THEN 'weekday' ELSE 'both' END AS segment,
       weekday, hour, count(*) AS plays
FROM (SELECT dayofweek(start_time)::SMALLINT AS weekday, hour(start_time)::SMALLINT AS hour FROM facts)
GROUP BY GROUPING SETS (hour, weekday, (weekday, hour))
