SELECT place AS location, (row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, artist, song))::INT AS rank,
       artist, song, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY place) AS share
FROM (SELECT lower(trim(location, ' ')) AS place, artist, song FROM plays)
WHERE place <> '' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY place, artist, song
QUALIFY rank <= 3
