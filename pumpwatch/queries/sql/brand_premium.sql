WITH measured AS (
    SELECT q.uf_sigla, produto, q.bandeira, q.posto_id, q.data_coleta, max(q.valor_venda) / avg(r.valor_venda) AS ratio
    FROM station_quotes q JOIN station_quotes r USING (codigo_ibge, produto, data_inicial)
    WHERE r.posto_id <> q.posto_id AND q.bandeira IS NOT NULL GROUP BY ALL
)
SELECT uf_sigla, produto, bandeira, count(*) AS n_quotes, count(DISTINCT posto_id) AS n_stations,
    avg(ratio) AS relative_price
FROM measured GROUP BY ALL
