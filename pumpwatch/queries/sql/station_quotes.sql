-- Places are matched by passing each distinct spelling through the weekly survey's statement.
WITH places AS (
    WITH weekly_prices AS (
        SELECT * FROM monthly_prices WHERE false
        UNION ALL BY NAME
        SELECT DISTINCT estado, municipio, to_json([estado, municipio])::VARCHAR AS _source_file,
            '2000-01-01' AS _ingested_at
        FROM station_prices
    )
    SELECT _source_file AS spelling, codigo_ibge, uf_sigla FROM ({resolved_only})
), cells AS (
    SELECT posto_id, upper(trim(produto)) AS produto,
        if(regexp_full_match(trim(data_da_coleta), '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
           try_strptime(trim(data_da_coleta), ['%d/%m/%Y', '%Y-%m-%d'])::DATE, NULL) AS data_coleta,
        data_coleta - dayofweek(data_coleta)::INT AS data_inicial, codigo_ibge, uf_sigla,
            upper(trim(bandeira)) AS bandeira,
        if(regexp_full_match(trim(valor_de_venda), '[+-]?\d+([.,]\d+)?'),
           try_cast(replace(trim(valor_de_venda), ',', '.') AS DECIMAL(10, 3)), NULL) AS valor_venda,
        try_cast(trim(_ingested_at) AS TIMESTAMP) AS ingested_at
    FROM station_prices JOIN places ON spelling = to_json([estado, municipio])::VARCHAR
)
SELECT * FROM cells WHERE COLUMNS(* EXCLUDE (bandeira)) IS NOT NULL AND valor_venda > 0
QUALIFY row_number() OVER (PARTITION BY posto_id, produto, data_coleta
    ORDER BY ingested_at DESC, valor_venda DESC, codigo_ibge DESC, uf_sigla DESC, bandeira DESC NULLS LAST) = 1
