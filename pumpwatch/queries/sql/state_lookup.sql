SELECT estado, uf_sigla, n_rows
FROM (SELECT estado, count(*) AS n_rows FROM weekly_prices GROUP BY estado)
LEFT JOIN state_map
    ON trim(regexp_replace(lower(strip_accents(uf_nome)), '[ \t\n\f\r]+', ' ', 'g'))
     = trim(regexp_replace(lower(strip_accents(estado)), '[ \t\n\f\r]+', ' ', 'g'))
