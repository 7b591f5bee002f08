SELECT data_inicial, data_final, uf_sigla, produto, avg(preco_medio_revenda) AS preco_medio_uf,
    min(preco_minimo_revenda) AS preco_minimo_uf, max(preco_maximo_revenda) AS preco_maximo_uf,
    stddev_samp(preco_medio_revenda) AS desvio_padrao_uf, count(*) AS n_municipios
FROM resolved_only GROUP BY ALL
