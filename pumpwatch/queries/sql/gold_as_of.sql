WITH early_prices AS (
    SELECT * FROM weekly_prices WHERE try_cast(trim(_ingested_at) AS TIMESTAMP) < TIMESTAMP '2025-07-01'
), early_snapshots AS (
    SELECT * FROM registry_snapshots WHERE snapshot_date < DATE '2025-07-01'
), past AS (
    WITH weekly_prices AS (SELECT * FROM early_prices), registry_snapshots AS (SELECT * FROM early_snapshots)
    SELECT *, true AS is_past FROM ({resolved_only})
), sums AS (
    SELECT data_inicial, data_final, uf_sigla, produto,
        avg(preco_medio_revenda) FILTER (is_past) AS price_then,
        avg(preco_medio_revenda) FILTER (NOT is_past) AS price_now,
        count(*) FILTER (is_past) AS rows_then, count(*) FILTER (NOT is_past) AS rows_now,
        sum(preco_medio_revenda) FILTER (is_past) * count(preco_medio_revenda) FILTER (NOT is_past)
            = sum(preco_medio_revenda) FILTER (NOT is_past) * count(preco_medio_revenda) FILTER (is_past) AS same
    FROM (SELECT * FROM past UNION ALL SELECT *, false FROM resolved_only) GROUP BY ALL
)
SELECT * EXCLUDE (same),
    CASE WHEN rows_then = 0 THEN 'added' WHEN rows_now = 0 THEN 'removed'
         WHEN rows_then = rows_now AND (same OR coalesce(price_then, price_now) IS NULL) THEN 'unchanged'
         ELSE 'restated' END AS change_kind
FROM sums
