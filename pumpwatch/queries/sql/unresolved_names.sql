WITH misses AS (
    SELECT *, count(*) OVER (PARTITION BY uf_sigla, nome_municipio_normalizado, nome_municipio_raw) AS uses
    FROM resolve_municipality WHERE codigo_ibge IS NULL
)
SELECT uf_sigla, nome_municipio_normalizado, count(*) AS n_rows, min(data_inicial) AS first_week,
    max(data_inicial) AS last_week, first(nome_municipio_raw ORDER BY uses DESC, nome_municipio_raw) AS usual_spelling,
    if(uf_sigla IS NULL, 'no_state', if(nome_municipio_normalizado <> '', 'unknown_name', 'no_name')) AS cause
FROM misses GROUP BY uf_sigla, nome_municipio_normalizado
