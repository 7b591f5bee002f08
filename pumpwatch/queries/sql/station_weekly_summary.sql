SELECT codigo_ibge, produto, data_inicial, count(*) AS n_quotes, count(DISTINCT posto_id) AS n_stations,
    avg(valor_venda) AS mean_price, median(valor_venda::DOUBLE) AS median_price,
        stddev_samp(valor_venda) AS stddev_price,
    min(valor_venda) AS min_price, max(valor_venda) AS max_price, max(preco_medio_revenda) AS published_price,
    if(published_price > 0, mean_price / published_price, NULL) AS price_ratio
FROM station_quotes LEFT JOIN current_prices USING (codigo_ibge, produto, data_inicial)
GROUP BY codigo_ibge, produto, data_inicial
