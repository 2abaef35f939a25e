SELECT day, count(*) AS plays, count(*) FILTER (NOT admitted) AS rejected,
       count(*) FILTER (admitted AND fits = 0) AS unmatched, count(*) FILTER (admitted AND fits = 1) AS matched_once,
       count(*) FILTER (admitted AND fits > 1) AS matched_many,
       coalesce(sum(greatest(fits, 1)) FILTER (admitted), 0)::BIGINT AS fact_rows
FROM (SELECT *, (SELECT count(*) FROM songs s WHERE s.title = p.song AND s.duration = p.seconds) AS fits FROM plays p)
GROUP BY day
