SELECT level, decade, count(*) AS plays, count(DISTINCT song_id) AS songs,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM (SELECT level, song_id, CASE WHEN year > 0 THEN year // 10 * 10 END AS decade FROM facts WHERE song_id IS NOT NULL)
GROUP BY level, decade
