SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM facts GROUP BY artist_id
