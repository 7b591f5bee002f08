SELECT codigo_ibge, data_inicial, e.preco_medio_revenda AS ethanol_price, g.preco_medio_revenda AS gasoline_price,
    ethanol_price / gasoline_price AS price_ratio, 10 * ethanol_price <= 7 * gasoline_price AS ethanol_pays
FROM current_prices e JOIN current_prices g USING (codigo_ibge, data_inicial)
WHERE e.produto = 'ETANOL HIDRATADO' AND g.produto = 'GASOLINA COMUM' AND ethanol_price > 0 AND gasoline_price > 0
