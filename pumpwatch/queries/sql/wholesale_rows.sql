WITH cells AS (
    SELECT if(regexp_full_match(trim(w.data_inicial), '\d{4}-\d\d-\d\d'), try_cast(trim(w.data_inicial) AS DATE), NULL)
        AS data_inicial,
        s.uf_sigla, upper(trim(w.produto)) AS produto,
        if(regexp_full_match(trim(w.preco_medio_distribuicao), '[+-]?\d+(\.\d+)?'),
           try_cast(trim(w.preco_medio_distribuicao) AS DECIMAL(10, 3)), NULL) AS preco_medio_distribuicao,
        try_cast(trim(_ingested_at) AS TIMESTAMP) AS ingested_at, _source_file, _ingested_at
    FROM wholesale_prices w
    JOIN state_map s
        ON trim(regexp_replace(lower(strip_accents(s.uf_nome)), '[ \t\n\f\r]+', ' ', 'g'))
         = trim(regexp_replace(lower(strip_accents(w.estado)), '[ \t\n\f\r]+', ' ', 'g'))
)
SELECT * FROM cells WHERE COLUMNS(*) IS NOT NULL
