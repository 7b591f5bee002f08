SELECT codigo_ibge, produto, data_inicial, uf_sigla, numero_postos_pesquisados, preco_medio_revenda,
    preco_minimo_revenda, preco_maximo_revenda, ingested_at
FROM resolved_only WHERE produto IS NOT NULL AND data_inicial IS NOT NULL AND preco_medio_revenda IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_ibge, produto, data_inicial
    ORDER BY ingested_at DESC, preco_medio_revenda DESC, numero_postos_pesquisados DESC NULLS LAST,
        preco_minimo_revenda DESC NULLS LAST, preco_maximo_revenda DESC NULLS LAST, uf_sigla DESC) = 1
