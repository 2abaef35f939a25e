SELECT batch_month, fact_rows, (sum(fact_rows) OVER so_far - fact_rows)::BIGINT AS first_id,
       (sum(fact_rows) OVER so_far - 1)::BIGINT AS last_id, earliest_play
FROM (
    SELECT date_trunc('month', file_day)::DATE AS batch_month, count(*) AS fact_rows, min(start_time) AS earliest_play
    FROM facts GROUP BY 1
)
WINDOW so_far AS (ORDER BY batch_month)
