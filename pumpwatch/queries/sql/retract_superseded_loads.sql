-- The raw load time passes through typing inside the file's name.
WITH labelled AS (
    SELECT *, to_json([_source_file, _ingested_at])::VARCHAR AS label FROM weekly_prices
), prices AS (
    WITH weekly_prices AS (SELECT * REPLACE (label AS _source_file) FROM labelled)
    SELECT *, _source_file AS label FROM ({resolved_only})
), priced AS (
    SELECT DISTINCT label, codigo_ibge, produto, data_inicial,
        ingested_at < max(ingested_at) OVER (PARTITION BY codigo_ibge, produto, data_inicial) AS superseded
    FROM prices WHERE produto IS NOT NULL AND data_inicial IS NOT NULL AND preco_medio_revenda IS NOT NULL
)
SELECT _source_file, _ingested_at, n_rows, coalesce(n, 0) AS n_keys, coalesce(n_old, 0) AS n_superseded,
    coalesce(n = n_old, false) AS retracted, if(retracted, 0, coalesce(n_resolved, 0)) AS resolved_after
FROM (SELECT label, _source_file, _ingested_at, count(*) AS n_rows FROM labelled GROUP BY ALL)
LEFT JOIN (SELECT label, count(*) AS n, count(*) FILTER (superseded) AS n_old FROM priced GROUP BY ALL) USING (label)
LEFT JOIN (SELECT label, count(*) AS n_resolved FROM prices GROUP BY ALL) USING (label)
