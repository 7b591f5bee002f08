WITH counts AS (
    SELECT ano_mes, column_name, cell, count(*) AS n
    FROM weekly_prices UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (_ingested_at, _source_file, fonte, ano_mes))))
    GROUP BY ALL
)
SELECT ano_mes, column_name, sum(n)::BIGINT AS n_rows, sum(if(cell IS NULL, n, 0))::BIGINT AS n_null,
    sum(if(cell = '-', n, 0))::BIGINT AS n_marker, count(cell) AS n_distinct, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counts GROUP BY ALL
