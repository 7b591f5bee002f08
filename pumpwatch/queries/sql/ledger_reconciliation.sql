WITH lines AS (
    SELECT fonte, _source_file AS source_file, _ingested_at, NULL AS n_rows FROM weekly_prices
    UNION ALL SELECT fonte, _source_file, _ingested_at, NULL FROM monthly_prices
    UNION ALL SELECT fonte, _source_file, _ingested_at, NULL FROM station_prices
    UNION ALL SELECT fonte, string_split(input_file, '/')[-1], NULL, n_rows FROM ingestion_log
), files AS (
    SELECT fonte, source_file, count(_ingested_at) AS bronze_rows, count(DISTINCT _ingested_at) AS bronze_loads,
        count(n_rows) AS ledger_records, coalesce(sum(n_rows), 0)::BIGINT AS logged_rows
    FROM lines GROUP BY ALL
)
SELECT *, CASE WHEN ledger_records = 0 THEN 'unlogged' WHEN bronze_rows = logged_rows THEN 'ok'
               WHEN bronze_rows = 0 THEN 'lost' ELSE 'mismatch' END AS status
FROM files
