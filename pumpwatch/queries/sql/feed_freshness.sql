WITH cells AS (
    SELECT 'weekly' AS feed, estado, trim(data_final) AS cell, _ingested_at FROM weekly_prices
    UNION ALL SELECT 'monthly', estado, trim(data_final), _ingested_at FROM monthly_prices
    UNION ALL SELECT 'station', estado, trim(data_da_coleta), _ingested_at FROM station_prices
    UNION ALL SELECT 'wholesale', estado, trim(data_final), _ingested_at FROM wholesale_prices
), arrivals AS (
    SELECT feed, s.uf_sigla,
        if(regexp_full_match(cell, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
           try_strptime(cell, ['%d/%m/%Y', '%Y-%m-%d'])::DATE, NULL) AS data_day,
        try_cast(trim(_ingested_at) AS TIMESTAMP)::DATE AS load_day,
        load_day + 8 - isodow(load_day)::INT AS run_day
    FROM cells c
    JOIN state_map s
        ON trim(regexp_replace(lower(strip_accents(s.uf_nome)), '[ \t\n\f\r]+', ' ', 'g'))
         = trim(regexp_replace(lower(strip_accents(c.estado)), '[ \t\n\f\r]+', ' ', 'g'))
), runs AS (
    SELECT feed, uf_sigla, run_day, count(*) AS n, max(data_day) AS data_day
    FROM arrivals WHERE data_day <= load_day GROUP BY ALL
), calendar AS (
    SELECT *
    FROM (VALUES ('weekly', 14), ('monthly', 45), ('station', 45), ('wholesale', 14)) AS limits(feed, max_age),
        (SELECT DISTINCT uf_sigla FROM state_map),
        (SELECT unnest(generate_series(min(run_day), max(run_day), INTERVAL 7 DAY))::DATE AS run_day FROM runs)
)
SELECT c.feed, c.uf_sigla, c.run_day, coalesce(sum(n) FILTER (r.run_day = c.run_day), 0)::BIGINT AS n_new,
    max(data_day) AS newest_day, (c.run_day - newest_day)::INT AS age_days,
    age_days IS NULL OR age_days > max_age AS stale
FROM calendar c LEFT JOIN runs r ON r.feed = c.feed AND r.uf_sigla = c.uf_sigla AND r.run_day <= c.run_day
GROUP BY c.feed, c.uf_sigla, c.run_day, max_age
