WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), runs AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), singles AS (
    SELECT lang, x, count(*) AS a FROM runs GROUP BY ALL
), pairs AS (
    SELECT lang, x, y, count(*) AS a FROM runs WHERE y IS NOT NULL GROUP BY ALL HAVING a >= 10
), triples AS (
    SELECT lang, x, y, z, count(*) AS a FROM runs WHERE z IS NOT NULL GROUP BY ALL HAVING a >= 10
), counts AS (
    SELECT lang, x AS part, a FROM singles UNION ALL SELECT lang, x || ' ' || y, a FROM pairs
), longest AS (
    SELECT lang, part, max(a) AS a FROM (SELECT lang, unnest([x || ' ' || y, y || ' ' || z]) AS part, a FROM triples)
    GROUP BY ALL
), cuts AS (
    SELECT p.lang, x AS head, y AS tail, 1 AS k, p.a
    FROM pairs p LEFT JOIN longest ON longest.lang = p.lang AND part = x || ' ' || y
    WHERE 100 * coalesce(longest.a, 0) < 50 * p.a
    UNION ALL SELECT lang, x, y || ' ' || z, 1, a FROM triples
    UNION ALL SELECT lang, x || ' ' || y, z, 2, a FROM triples
), weakest AS (
    SELECT c.lang, head || ' ' || tail AS phrase, c.a, h.a AS l, t.a AS r,
           (1000000::HUGEINT * c.a * c.a // (h.a::HUGEINT * t.a))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.part = head
    JOIN counts t ON t.lang = c.lang AND t.part = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(a)::BIGINT AS n FROM singles GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
