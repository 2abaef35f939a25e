WITH listened AS (
    SELECT user_id, min(ts) AS t1, min(day) AS first_day FROM plays
    WHERE level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
), looked AS (
    SELECT *, (SELECT min(ts) FROM log WHERE user_id = u.user_id AND page = 'Upgrade' AND ts >= t1) AS t2
    FROM listened u
), paid AS (
    SELECT *, (SELECT min(ts) FROM log WHERE user_id = u.user_id AND page = 'SubmitUpgrade' AND ts >= t2) AS t3
    FROM looked u
)
SELECT date_trunc('week', first_day)::DATE AS week, count(*) AS free_listeners, count(t2) AS viewed,
       count(t3) AS upgraded,
       median(t3 - t1)::DOUBLE AS median_seconds
FROM paid GROUP BY 1
