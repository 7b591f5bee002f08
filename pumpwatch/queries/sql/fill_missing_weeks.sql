WITH steps AS (
    SELECT *, unnest(range(0, 57, 7))::INT AS age FROM (
        SELECT *, lead(data_inicial) OVER (PARTITION BY codigo_ibge, produto ORDER BY data_inicial) AS next_week
        FROM current_prices
    )
)
SELECT codigo_ibge, produto, s.data_inicial + age AS data_inicial, preco_medio_revenda,
    s.data_inicial AS observed_week, age > 0 AS is_filled
FROM steps s WHERE age = 0 OR s.data_inicial + age < next_week
