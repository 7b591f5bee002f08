WITH RECURSIVE passes AS (
    SELECT codigo_ibge, produto, data_inicial, preco_medio_revenda, 0 AS round_no, 0::DOUBLE AS z_score, true AS active
    FROM current_prices
    UNION ALL
    SELECT *, bool_or(abs(z_score) > 3) OVER (PARTITION BY produto, data_inicial) FROM (
        SELECT codigo_ibge, produto, data_inicial, preco_medio_revenda, round_no + 1,
            (preco_medio_revenda - avg(preco_medio_revenda) OVER peers)
                / nullif(stddev_samp(preco_medio_revenda) OVER peers, 0) AS z_score
        FROM passes p WHERE active AND abs(p.z_score) <= 3
        WINDOW peers AS (PARTITION BY produto, data_inicial)
    )
)
SELECT * EXCLUDE (active) FROM passes WHERE abs(z_score) > 3
