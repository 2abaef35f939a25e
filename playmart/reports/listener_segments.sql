SELECT CASE grouping(location, level, gender) WHEN 0 THEN 'all' WHEN 3 THEN 'location' WHEN 5 THEN 'level'
     ELSE 'gender' END AS segment,
       location, level, gender, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM (SELECT user_id, location, level, (SELECT min(gender) FROM users WHERE id = user_id) AS gender FROM facts)
GROUP BY GROUPING SETS (location, level, gender, (location, level, gender))
