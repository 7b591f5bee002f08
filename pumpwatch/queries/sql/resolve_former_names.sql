WITH days AS (
    SELECT DISTINCT snapshot_date AS day FROM registry_snapshots
), misses AS (
    SELECT data_inicial, uf_sigla, nome_municipio_normalizado, produto, preco_medio_revenda,
        coalesce((SELECT max(day) FROM days WHERE day <= data_inicial), (SELECT min(day) FROM days)) AS snapshot_date
    FROM resolve_municipality WHERE codigo_ibge IS NULL AND data_inicial IS NOT NULL
), former AS (
    SELECT snapshot_date, uf_sigla, min(codigo_ibge) AS codigo_ibge,
        trim(regexp_replace(lower(strip_accents(nome_municipio)), '[ \t\n\f\r]+', ' ', 'g'))
            AS nome_municipio_normalizado
    FROM registry_snapshots r GROUP BY ALL HAVING count(DISTINCT r.codigo_ibge) = 1
)
SELECT misses.*, f.codigo_ibge,
    EXISTS (SELECT 1 FROM municipality_dimension d WHERE d.codigo_ibge = f.codigo_ibge) AS still_registered
FROM misses JOIN former f USING (snapshot_date, uf_sigla, nome_municipio_normalizado)
