SELECT 'municipality_dimension' AS dataset, 'uf_sigla' AS column_name, uf_sigla AS bad_value, count(*) AS n_records
FROM municipality_dimension
-- The 27 state codes.
WHERE uf_sigla NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR',
    'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO')
GROUP BY uf_sigla
UNION ALL
SELECT 'typed_prices', 'produto', produto, count(*) FROM typed_prices
-- The seven product labels.
WHERE produto NOT IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10',
    'GLP', 'GNV')
GROUP BY produto
