WITH entrants AS (
    SELECT produto, data_inicial, codigo_ibge, max(coeficiente_variacao) AS coeficiente_variacao
    FROM price_dispersion GROUP BY ALL
)
SELECT produto, data_inicial,
    (row_number() OVER (contest ORDER BY coeficiente_variacao DESC, codigo_ibge))::INT AS rank_no,
    codigo_ibge, coeficiente_variacao, count(*) OVER contest AS n_ranked
FROM entrants WHERE COLUMNS(*) IS NOT NULL
WINDOW contest AS (PARTITION BY produto, data_inicial) QUALIFY rank_no <= 10
