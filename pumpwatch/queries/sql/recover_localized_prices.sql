WITH cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(data_inicial), '\d{4}-\d\d-\d\d') THEN try_cast(trim(data_inicial) AS DATE)
             WHEN regexp_full_match(trim(data_inicial), '\d\d/\d\d/\d{4}')
                 THEN try_strptime(trim(data_inicial), '%d/%m/%Y')::DATE END AS first_day,
        CASE WHEN regexp_full_match(trim(data_final), '\d{4}-\d\d-\d\d') THEN try_cast(trim(data_final) AS DATE)
             WHEN regexp_full_match(trim(data_final), '\d\d/\d\d/\d{4}')
                 THEN try_strptime(trim(data_final), '%d/%m/%Y')::DATE END AS last_day,
        CASE WHEN regexp_full_match(trim(numero_de_postos_pesquisados), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(try_cast(replace(trim(numero_de_postos_pesquisados), ',', '.') AS DECIMAL(18, 0))
                 AS INT) END AS stations,
        CASE WHEN regexp_full_match(trim(preco_medio_revenda), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(replace(trim(preco_medio_revenda), ',', '.') AS DECIMAL(10, 3)) END AS mean,
        CASE WHEN regexp_full_match(trim(desvio_padrao_revenda), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(replace(trim(desvio_padrao_revenda), ',', '.') AS DECIMAL(10, 3)) END AS deviation,
        CASE WHEN regexp_full_match(trim(preco_minimo_revenda), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(replace(trim(preco_minimo_revenda), ',', '.') AS DECIMAL(10, 3)) END AS lowest,
        CASE WHEN regexp_full_match(trim(preco_maximo_revenda), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(replace(trim(preco_maximo_revenda), ',', '.') AS DECIMAL(10, 3)) END AS highest,
        CASE WHEN regexp_full_match(trim(margem_media_revenda), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(replace(trim(margem_media_revenda), ',', '.') AS DECIMAL(10, 3)) END AS margin,
        CASE WHEN regexp_full_match(trim(coef_de_variacao_revenda), '[+-]?\d+([.,]\d+)?')
             THEN try_cast(replace(trim(coef_de_variacao_revenda), ',', '.') AS DECIMAL(10, 4)) END AS coefficient,
        try_cast(trim(_ingested_at) AS TIMESTAMP) AS loaded
    FROM weekly_prices
    -- Of the rows that are readable now, these were not readable before.
    WHERE regexp_matches(concat(data_inicial, data_final, numero_de_postos_pesquisados, preco_medio_revenda,
        desvio_padrao_revenda,
                 preco_minimo_revenda, preco_maximo_revenda), '[,/]')
)
SELECT first_day AS data_inicial, last_day AS data_final, upper(trim(regiao)) AS regiao,
    upper(trim(estado)) AS uf_nome_raw, s.uf_sigla, upper(trim(municipio)) AS nome_municipio_raw,
    trim(regexp_replace(lower(strip_accents(municipio)), '[ \t\n\f\r]+', ' ', 'g')) AS nome_municipio_normalizado,
    upper(trim(produto)) AS produto, stations AS numero_postos_pesquisados, trim(unidade_de_medida) AS unidade_medida,
    mean AS preco_medio_revenda, deviation AS desvio_padrao_revenda, lowest AS preco_minimo_revenda,
    highest AS preco_maximo_revenda, margin AS margem_media_revenda, coefficient AS coef_variacao_revenda,
    _source_file, loaded AS ingested_at
FROM cells c
LEFT JOIN state_map s
    ON trim(regexp_replace(lower(strip_accents(s.uf_nome)), '[ \t\n\f\r]+', ' ', 'g'))
     = trim(regexp_replace(lower(strip_accents(c.estado)), '[ \t\n\f\r]+', ' ', 'g'))
WHERE (first_day IS NULL) = (c.data_inicial IS NULL)
    AND (last_day IS NULL) = (c.data_final IS NULL)
    AND (stations IS NULL) = (c.numero_de_postos_pesquisados IS NULL)
    AND (mean IS NULL) = (c.preco_medio_revenda IS NULL)
    AND (deviation IS NULL) = (c.desvio_padrao_revenda IS NULL)
    AND (lowest IS NULL) = (c.preco_minimo_revenda IS NULL)
    AND (highest IS NULL) = (c.preco_maximo_revenda IS NULL)
    AND loaded IS NOT NULL
