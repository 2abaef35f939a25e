SELECT song_id, plays, row_number() OVER by_plays AS rank, (sum(plays) OVER by_plays)::BIGINT AS cumulative_plays,
       sum(plays) OVER by_plays / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM (SELECT id AS song_id, count(f.song_id) AS plays
    FROM (SELECT DISTINCT id FROM songs) LEFT JOIN facts f ON f.song_id = id GROUP BY id)
WINDOW by_plays AS (ORDER BY plays DESC, song_id)
