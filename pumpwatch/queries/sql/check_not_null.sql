SELECT dataset, unnest(map_keys(map_from_entries(list_filter(map_entries(nulls), lambda e: e.value)))) AS column_name,
    codigo_ibge, uf_sigla, produto, data_inicial
FROM (
    SELECT 'municipality_dimension' AS dataset, codigo_ibge, uf_sigla,
        MAP {'codigo_ibge': codigo_ibge IS NULL, 'nome_municipio_normalizado': nome_municipio_normalizado IS NULL,
             'uf_sigla': uf_sigla IS NULL} AS nulls
    FROM municipality_dimension
    UNION ALL BY NAME
    SELECT 'typed_prices' AS dataset, uf_sigla, produto, data_inicial,
        MAP {'data_inicial': data_inicial IS NULL, 'produto': produto IS NULL,
             'preco_medio_revenda': preco_medio_revenda IS NULL} AS nulls
    FROM typed_prices
    UNION ALL BY NAME
    SELECT 'name_exceptions' AS dataset, codigo_ibge, uf_sigla,
        MAP {'nome_anp_normalizado': nome_anp_normalizado IS NULL, 'codigo_ibge': codigo_ibge IS NULL} AS nulls
    FROM name_exceptions
    UNION ALL BY NAME
    SELECT 'state_weekly_prices' AS dataset, uf_sigla, produto, data_inicial,
        MAP {'uf_sigla': uf_sigla IS NULL, 'produto': produto IS NULL} AS nulls
    FROM state_weekly_prices
    UNION ALL BY NAME
    SELECT 'price_dispersion' AS dataset, codigo_ibge, uf_sigla, produto, data_inicial,
        MAP {'codigo_ibge': codigo_ibge IS NULL} AS nulls
    FROM price_dispersion
)
