SELECT * FROM (
    SELECT unnest([
        if(data_final <> data_inicial + 6, 'period', NULL),
        if(preco_medio_revenda < preco_minimo_revenda, 'below_minimum', NULL),
        if(preco_medio_revenda > preco_maximo_revenda, 'above_maximum', NULL),
        if(desvio_padrao_revenda < 0, 'deviation', NULL),
        if(numero_postos_pesquisados < 1, 'stations', NULL),
        if(preco_medio_revenda > 0 AND desvio_padrao_revenda NOT BETWEEN
               (coef_variacao_revenda - 0.001)::DECIMAL(20, 4) * preco_medio_revenda
           AND (coef_variacao_revenda + 0.001)::DECIMAL(20, 4) * preco_medio_revenda, 'coefficient', NULL)
    ]) AS broken_rule, data_inicial, uf_sigla, nome_municipio_normalizado, produto, preco_medio_revenda,
    _source_file, ingested_at
    FROM typed_prices
) WHERE broken_rule IS NOT NULL
