SELECT codigo_ibge, nome_municipio,
    trim(regexp_replace(lower(strip_accents(nome_municipio)), '[ \t\n\f\r]+', ' ', 'g')) AS nome_municipio_normalizado,
    uf_sigla, uf_nome, regiao
FROM registry_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()
