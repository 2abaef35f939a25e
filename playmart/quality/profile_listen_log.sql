WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listen_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN column_type = 'VARCHAR' THEN coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT END AS blanks,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(value))::INT END AS longest
FROM (DESCRIBE listen_log) LEFT JOIN counts USING (column_name)
GROUP BY column_name, column_type
