SELECT uf_sigla, nome_municipio_normalizado, codigo_ibge, count(*) AS n_rows,
    min(data_inicial) AS first_week, max(data_inicial) AS last_week
FROM resolve_municipality WHERE metodo_match = 'direto' GROUP BY ALL
