SELECT _source_file, column_name, raw_value, count(*) AS n_cells
FROM weekly_prices UNPIVOT (raw_value FOR column_name IN (
    data_inicial, data_final, numero_de_postos_pesquisados, preco_medio_revenda, desvio_padrao_revenda,
    preco_minimo_revenda, preco_maximo_revenda, _ingested_at))
WHERE NOT CASE
    WHEN column_name = '_ingested_at' THEN try_cast(trim(raw_value) AS TIMESTAMP) IS NOT NULL
    WHEN column_name LIKE 'data%' THEN regexp_full_match(trim(raw_value), '\d{4}-\d\d-\d\d')
        AND try_cast(trim(raw_value) AS DATE) IS NOT NULL
    WHEN NOT regexp_full_match(trim(raw_value), '[+-]?\d+(\.\d+)?') THEN false
    WHEN column_name LIKE 'numero%' THEN try_cast(try_cast(trim(raw_value) AS DECIMAL(18, 0)) AS INT) IS NOT NULL
    ELSE try_cast(trim(raw_value) AS DECIMAL(10, 3)) IS NOT NULL END
GROUP BY ALL
