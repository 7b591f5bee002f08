SELECT codigo_ibge, produto, data_inicial AS latest_week, preco_medio_revenda AS latest_price,
    lead(data_inicial) OVER back AS previous_week, lead(preco_medio_revenda) OVER back AS previous_price,
    latest_price - previous_price AS price_change
FROM current_prices WINDOW back AS (PARTITION BY codigo_ibge, produto ORDER BY data_inicial DESC)
QUALIFY row_number() OVER back = 1
