WITH figures AS (
    SELECT DISTINCT codigo_ibge, produto, data_inicial, preco_medio_revenda, coeficiente_variacao,
        z_score IS NOT NULL AS is_anomaly
    FROM price_dispersion LEFT JOIN price_anomalies USING (codigo_ibge, produto, data_inicial, preco_medio_revenda)
    WHERE produto IS NOT NULL AND data_inicial IS NOT NULL
), histories AS (
    SELECT codigo_ibge, produto,
        list(struct_pack(data_inicial, preco_medio_revenda, coeficiente_variacao, is_anomaly)
             ORDER BY data_inicial, preco_medio_revenda NULLS LAST, coeficiente_variacao NULLS LAST) AS weeks
    FROM figures GROUP BY codigo_ibge, produto
), nested AS (
    SELECT codigo_ibge, list(struct_pack(produto, weeks) ORDER BY produto) AS products
    FROM histories GROUP BY codigo_ibge
), towns AS (
    SELECT codigo_ibge, min(uf_sigla) AS uf_sigla, min(nome_municipio_ibge) AS nome_municipio_ibge
    FROM price_dispersion GROUP BY codigo_ibge
)
SELECT towns.*, coalesce(products, []) AS products FROM towns LEFT JOIN nested USING (codigo_ibge)
