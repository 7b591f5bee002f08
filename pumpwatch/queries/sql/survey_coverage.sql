WITH members AS (
    SELECT DISTINCT uf_sigla, codigo_ibge FROM municipality_dimension WHERE uf_sigla IS NOT NULL
        AND codigo_ibge IS NOT NULL
), visits AS (
    SELECT DISTINCT codigo_ibge, data_inicial FROM resolved_only WHERE data_inicial IS NOT NULL
), due AS (
    SELECT *, unnest((SELECT list(DISTINCT data_inicial) FROM visits)) AS week FROM members
)
SELECT uf_sigla, week AS data_inicial, count(*) AS n_registered, count(a.codigo_ibge) AS n_surveyed,
    count(b.codigo_ibge) FILTER (a.codigo_ibge IS NULL) AS n_dropped, n_surveyed / n_registered AS coverage
FROM due
LEFT JOIN visits a ON a.codigo_ibge = due.codigo_ibge AND a.data_inicial = week
LEFT JOIN visits b ON b.codigo_ibge = due.codigo_ibge AND b.data_inicial = week - 7
GROUP BY uf_sigla, week
