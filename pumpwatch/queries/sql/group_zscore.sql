SELECT codigo_ibge, nome_municipio_ibge, uf_sigla, produto, data_inicial, preco_medio_revenda,
    avg(preco_medio_revenda) OVER peers AS media_produto_semana,
    stddev_samp(preco_medio_revenda) OVER peers AS desvio_produto_semana,
    if(min(preco_medio_revenda) OVER peers < max(preco_medio_revenda) OVER peers,
       round((preco_medio_revenda - media_produto_semana) / desvio_produto_semana, 3), NULL) AS z_score
FROM resolved_only WHERE produto IS NOT NULL AND data_inicial IS NOT NULL
WINDOW peers AS (PARTITION BY produto, data_inicial)
