SELECT DISTINCT ON (data_inicial, uf_sigla, produto) * EXCLUDE (_source_file, _ingested_at) FROM wholesale_rows
ORDER BY ingested_at DESC, preco_medio_distribuicao DESC
