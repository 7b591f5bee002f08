SELECT municipio, trim(regexp_replace(lower(strip_accents(municipio)), '[ \t\n\f\r]+', ' ', 'g')) AS match_key,
    count(*) AS n_rows
FROM weekly_prices WHERE municipio IS NOT NULL GROUP BY municipio
