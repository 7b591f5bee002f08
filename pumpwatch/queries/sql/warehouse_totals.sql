SELECT dataset, layer, n_rows, first_week, last_week, price_total::DECIMAL(30, 3) AS price_total FROM (
    SELECT 'typed_prices', 'silver', count(*), min(data_inicial), max(data_inicial), sum(preco_medio_revenda)
    FROM typed_prices
    UNION ALL SELECT 'municipality_dimension', 'silver', count(*), NULL, NULL, NULL FROM municipality_dimension
    UNION ALL SELECT 'resolve_municipality', 'silver', count(*), min(data_inicial), max(data_inicial),
        sum(preco_medio_revenda)
    FROM resolve_municipality
    UNION ALL SELECT 'state_weekly_prices', 'gold', count(*), min(data_inicial), max(data_inicial), sum(preco_maximo_uf)
    FROM state_weekly_prices
    UNION ALL SELECT 'national_price_series', 'gold', count(*), min(data_inicial), max(data_inicial),
        sum(preco_maximo_brasil)
    FROM national_price_series
    UNION ALL SELECT 'price_dispersion', 'gold', count(*), min(data_inicial), max(data_inicial),
        sum(preco_medio_revenda)
    FROM price_dispersion
    UNION ALL SELECT 'price_anomalies', 'gold', count(*), min(data_inicial), max(data_inicial), sum(preco_medio_revenda)
    FROM price_anomalies
    UNION ALL SELECT 'retail_margin', 'gold', 0, NULL, NULL, NULL
) totals(dataset, layer, n_rows, first_week, last_week, price_total)
