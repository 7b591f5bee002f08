WITH histories AS (
    SELECT codigo_ibge, produto, p.data_inicial, p.preco_medio_revenda, count(*)::INT AS n_history,
        median(h.preco_medio_revenda::DECIMAL(11, 4)) AS baseline
    FROM current_prices p JOIN current_prices h USING (codigo_ibge, produto)
    WHERE p.data_inicial - h.data_inicial BETWEEN 1 AND 56 GROUP BY ALL
)
SELECT *, preco_medio_revenda / baseline AS price_ratio FROM histories
WHERE n_history >= 4 AND baseline > 0 AND 10 * abs(preco_medio_revenda - baseline) > baseline
