SELECT 'state_map' AS seed, nullif(uf_nome, '') AS lookup_name, nullif(uf_sigla, '') AS uf_sigla,
    NULL::BIGINT AS codigo_ibge, NULL::VARCHAR AS nome_ibge_correto
FROM state_map
UNION ALL
SELECT 'name_exceptions', nullif(nome_anp_normalizado, ''), nullif(uf_sigla, ''), codigo_ibge,
    nullif(nome_ibge_correto, '')
FROM name_exceptions
