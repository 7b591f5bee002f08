SELECT p.*, d.regiao AS regiao_ibge,
    coalesce(d.codigo_ibge, e.codigo_ibge) AS codigo_ibge,
    coalesce(d.nome_municipio, e.nome_ibge_correto) AS nome_municipio_ibge,
    if(d.codigo_ibge IS NULL, if(e.codigo_ibge IS NULL, 'nao_resolvido', 'exception_dict'), 'direto') AS metodo_match,
    d.codigo_ibge IS NULL AND e.codigo_ibge IS NULL AS municipio_nao_resolvido
FROM typed_prices p
LEFT JOIN municipality_dimension d USING (uf_sigla, nome_municipio_normalizado)
LEFT JOIN name_exceptions e
    ON e.uf_sigla = p.uf_sigla
    AND e.nome_anp_normalizado = if(d.codigo_ibge IS NULL, p.nome_municipio_normalizado, NULL)
