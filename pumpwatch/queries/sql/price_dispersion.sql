-- The quotient is rounded in whole numbers, as dividing decimals would give a double.
SELECT codigo_ibge, nome_municipio_ibge, uf_sigla, produto, data_inicial, preco_medio_revenda, desvio_padrao_revenda,
    if(b > 0, sign(a) * ((abs(a) * 20000 + b) // (2 * b)) / 10000, NULL) AS coeficiente_variacao
FROM (SELECT *, (desvio_padrao_revenda * 1000)::BIGINT AS a, (preco_medio_revenda * 1000)::BIGINT AS b
    FROM resolved_only)
