SELECT column_name, raw_value,
    CASE WHEN NOT regexp_full_match(trim(raw_value), '[+-]?\d+(\.\d+)?') THEN NULL
         WHEN column_name LIKE 'margem%' THEN try_cast(trim(raw_value) AS DECIMAL(10, 3))
         ELSE try_cast(trim(raw_value) AS DECIMAL(10, 4)) END AS value,
    count(*) AS n_cells
FROM weekly_prices UNPIVOT (raw_value FOR column_name IN (margem_media_revenda, coef_de_variacao_revenda))
GROUP BY ALL
