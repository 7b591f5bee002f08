-- Brute force over each state. levenshtein counts bytes, so the no-break space becomes a one-byte stand-in.
WITH RECURSIVE spellings AS (
    SELECT uf_sigla, nome_municipio_normalizado AS name, n_rows FROM unresolved_names WHERE cause = 'unknown_name'
), links AS (
    SELECT uf_sigla, a.name, b.name AS other FROM spellings a JOIN spellings b USING (uf_sigla)
    WHERE levenshtein(replace(a.name, chr(160), chr(1)), replace(b.name, chr(160), chr(1))) <= 2
), reach AS (
    SELECT * FROM links
    UNION SELECT r.uf_sigla, r.name, l.other FROM reach r JOIN links l ON l.uf_sigla = r.uf_sigla AND l.name = r.other
)
SELECT r.uf_sigla, r.name AS nome_municipio_normalizado, first(s.name ORDER BY s.n_rows DESC, s.name) AS cluster_name,
    count(*) AS cluster_size, sum(s.n_rows)::BIGINT AS cluster_rows
FROM reach r JOIN spellings s ON s.uf_sigla = r.uf_sigla AND s.name = r.other GROUP BY ALL
