WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no
    FROM (SELECT DISTINCT snapshot_date FROM registry_snapshots)
), chosen AS (
    SELECT * FROM registry_snapshots JOIN days USING (snapshot_date) WHERE codigo_ibge IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_ibge, snapshot_date ORDER BY nome_municipio DESC NULLS LAST,
        uf_sigla DESC NULLS LAST, uf_nome DESC NULLS LAST, regiao DESC NULLS LAST) = 1
), runs AS (
    SELECT codigo_ibge, nome_municipio, uf_sigla, uf_nome, regiao, run,
        min(snapshot_date) AS valid_from, max(day_no) + 1 AS day_no
    FROM (SELECT *, day_no - row_number() OVER (
              PARTITION BY codigo_ibge, nome_municipio, uf_sigla, uf_nome, regiao ORDER BY day_no) AS run FROM chosen)
    GROUP BY ALL
)
SELECT codigo_ibge, valid_from, snapshot_date AS valid_to,
    (row_number() OVER (PARTITION BY codigo_ibge ORDER BY valid_from))::INT AS version_no,
    nome_municipio, uf_sigla, uf_nome, regiao
FROM runs LEFT JOIN days USING (day_no)
