SELECT data_inicial, uf_sigla, nome_municipio_normalizado, produto, count(*) AS n_records,
    count(DISTINCT _source_file) AS n_files, count(DISTINCT ingested_at) AS n_loads,
    count(DISTINCT preco_medio_revenda) AS n_prices
FROM typed_prices
WHERE COLUMNS(['data_inicial', 'uf_sigla', 'nome_municipio_normalizado', 'produto']) IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
