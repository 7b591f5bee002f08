-- Brute force over each state. levenshtein counts bytes, so the no-break space becomes a one-byte stand-in.
WITH near AS (
    SELECT u.uf_sigla, u.nome_municipio_normalizado, d.codigo_ibge,
        levenshtein(replace(u.nome_municipio_normalizado, chr(160), chr(1)),
                    replace(d.nome_municipio_normalizado, chr(160), chr(1))) AS distance
    FROM unresolved_names u JOIN municipality_dimension d USING (uf_sigla)
    WHERE d.codigo_ibge IS NOT NULL AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY u.uf_sigla, u.nome_municipio_normalizado)
)
SELECT uf_sigla, nome_municipio_normalizado, n_rows, min(codigo_ibge) AS codigo_ibge,
    min(distance)::INT AS edit_distance, count(DISTINCT codigo_ibge) AS n_candidates
FROM unresolved_names LEFT JOIN near USING (uf_sigla, nome_municipio_normalizado)
WHERE cause = 'unknown_name' GROUP BY ALL
