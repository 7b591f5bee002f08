-- Prices are in thousandths until the end, so that both roundings are exact.
WITH retail AS (
    SELECT data_inicial, data_final, uf_sigla, produto,
        sum((preco_medio_revenda * 1000)::BIGINT) AS total, count(preco_medio_revenda) AS n
    FROM resolved_only GROUP BY ALL
), paired AS (
    SELECT *, (sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT AS mean,
        (preco_medio_distribuicao * 1000)::BIGINT AS cost, if(abs(mean - cost) < 1e10, mean - cost, NULL) AS margin
    FROM retail JOIN typed_wholesale USING (data_inicial, uf_sigla, produto)
)
SELECT data_inicial, uf_sigla, produto, (mean * 0.001)::DECIMAL(10, 3) AS preco_medio_revenda, preco_medio_distribuicao,
    (margin * 0.001)::DECIMAL(10, 3) AS margem_absoluta,
    sign(margin) * sign(cost) * ((abs(margin) * 20000 + abs(cost)) // nullif(2 * abs(cost), 0)) / 10000
        AS margem_percentual
FROM paired
