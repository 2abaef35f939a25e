WITH rules (rule) AS (
    VALUES ('whole_seconds'), ('first_song_only'), ('nearest_second'), ('full_precision')
), fitting AS (
    SELECT rule, title, cut, CASE rule WHEN 'first_song_only' THEN 1 ELSE count(*) END AS songs
    FROM (
        SELECT DISTINCT rule, song_id, title, artist_id, year,
               CASE rule WHEN 'nearest_second' THEN round(duration) WHEN 'full_precision' THEN duration
                    ELSE trunc(duration) END AS cut
        FROM song_catalog, rules
    )
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY rule, title, cut
), outcomes AS (
    SELECT r.rule, coalesce(songs, 0) AS songs
    FROM plays CROSS JOIN rules r
    LEFT JOIN fitting f ON f.rule = r.rule AND title = song
        AND cut = CASE r.rule WHEN 'nearest_second' THEN round(length) WHEN 'full_precision' THEN length
             ELSE trunc(length) END
    WHERE admitted
)
SELECT rule, count(*) FILTER (songs = 0) AS unmatched, count(*) FILTER (songs = 1) AS matched_once,
       count(*) FILTER (songs > 1) AS matched_many, (coalesce(sum(songs), 0) + unmatched)::BIGINT AS fact_rows
FROM rules LEFT JOIN outcomes USING (rule)
GROUP BY rule
