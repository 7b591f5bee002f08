WITH suite AS (
    SELECT unnest([
        'not_null:municipality_dimension.codigo_ibge', 'not_null:municipality_dimension.nome_municipio_normalizado',
        'not_null:municipality_dimension.uf_sigla', 'not_null:typed_prices.data_inicial',
            'not_null:typed_prices.produto',
        'not_null:typed_prices.preco_medio_revenda', 'not_null:name_exceptions.nome_anp_normalizado',
        'not_null:name_exceptions.codigo_ibge', 'not_null:state_weekly_prices.uf_sigla',
        'not_null:state_weekly_prices.produto', 'not_null:price_dispersion.codigo_ibge',
        'accepted_values:municipality_dimension.uf_sigla', 'accepted_values:typed_prices.produto',
        'unique', 'price_range', 'match_rate'
    ]) AS check_name
), counted AS (
    SELECT check_name, if(check_name = 'accepted_values:typed_prices.produto', 'warn', 'error') AS severity,
        (SELECT count(*) FROM violations v WHERE v.check_name = suite.check_name) AS failures
    FROM suite
)
SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status,
    if(bool_or(failures > 0 AND severity = 'error') OVER (), 'fail', 'pass') AS overall_status
FROM counted
