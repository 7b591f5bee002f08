WITH visits AS (
    SELECT date_trunc('month', data_inicial)::DATE AS month_start, produto, uf_sigla,
        trim(regexp_replace(lower(strip_accents(regiao)), '[ \t\n\f\r]+', ' ', 'g')) AS regiao,
        preco_medio_revenda::DOUBLE AS price, numero_postos_pesquisados AS stations
    FROM resolved_only WHERE produto IS NOT NULL AND data_inicial IS NOT NULL AND price IS NOT NULL AND stations > 0
)
SELECT month_start, produto, ['state', 'region', 'nation'][1 + grouping(regiao) + grouping(uf_sigla)] AS geo_level,
    regiao, uf_sigla, count(*) AS n_rows, sum(stations)::BIGINT AS n_visits,
    sum(price * stations) / sum(stations) AS weighted_price
FROM visits GROUP BY month_start, produto, ROLLUP (regiao, uf_sigla)
