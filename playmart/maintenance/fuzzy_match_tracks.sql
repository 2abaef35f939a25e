-- DuckDB counts edits in bytes, so each pair of titles is first respelled in one-byte letters.
WITH missed AS (
    SELECT artist, song, seconds, count(*) AS plays FROM plays p
    WHERE artist IS NOT NULL AND song IS NOT NULL AND seconds IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND trunc(c.duration) = p.seconds)
    GROUP BY ALL
), pairs AS (
    SELECT m.*, song_id, abs(trunc(duration) - seconds) AS gap, lower(trim(song, ' ')) AS a,
           lower(trim(title, ' ')) AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '(?s).')), '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM missed m JOIN song_catalog ON artist_name = artist AND abs(trunc(duration) - seconds) <= 3
    WHERE song_id IS NOT NULL AND title IS NOT NULL
), best AS (
    SELECT artist, song, seconds, song_id, levenshtein(translate(a, letters, bytes),
           translate(b, letters, bytes))::INT AS edits
    FROM pairs WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY artist, song, seconds ORDER BY edits, gap, song_id) = 1
)
SELECT artist, song, seconds, plays, song_id, edits FROM missed LEFT JOIN best USING (artist, song, seconds)
