SELECT date_trunc('month', data_inicial)::DATE AS month_start, uf_sigla, produto,
    avg(preco_medio_revenda) AS preco_medio_uf, min(preco_minimo_revenda) AS preco_minimo_uf,
    max(preco_maximo_revenda) AS preco_maximo_uf, stddev_samp(preco_medio_revenda) AS desvio_padrao_uf,
    count(*) AS n_municipios
FROM (WITH weekly_prices AS (SELECT * FROM monthly_prices) SELECT * FROM ({resolved_only}))
WHERE produto IS NOT NULL AND data_inicial IS NOT NULL GROUP BY ALL
