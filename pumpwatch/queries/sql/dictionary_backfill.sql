WITH entries AS (
    SELECT nome_municipio_normalizado AS nome_anp_normalizado, uf_sigla, codigo_ibge
    FROM suggest_exceptions WHERE n_candidates = 1
), dictionary AS (
    SELECT * FROM entries
    UNION ALL SELECT nome_anp_normalizado, uf_sigla, codigo_ibge
    FROM name_exceptions ANTI JOIN entries USING (nome_anp_normalizado, uf_sigla)
), rematched AS (
    SELECT p.uf_sigla, count(*) AS n_rows, count(coalesce(d.codigo_ibge, e.codigo_ibge)) AS n_resolved
    FROM typed_prices p
    LEFT JOIN municipality_dimension d USING (uf_sigla, nome_municipio_normalizado)
    LEFT JOIN dictionary e
        ON e.uf_sigla = p.uf_sigla
        AND e.nome_anp_normalizado = if(d.codigo_ibge IS NULL, p.nome_municipio_normalizado, NULL)
    GROUP BY p.uf_sigla
)
SELECT uf_sigla, (SELECT count(*) FROM entries e WHERE e.uf_sigla = a.uf_sigla) AS n_entries,
    (SELECT count(*) - count(codigo_ibge) FROM resolve_municipality r
     WHERE r.uf_sigla IS NOT DISTINCT FROM a.uf_sigla) AS unresolved_before,
    n_rows - n_resolved AS unresolved_after, n_resolved AS resolved_after
FROM rematched a
