SELECT ingested_at::DATE AS load_day, count(*) AS n_rows, count(*) - count(codigo_ibge) AS n_unresolved,
    count(produto) FILTER (
        preco_medio_revenda NOT BETWEEN if(produto = 'GLP', 40, 0) AND if(produto = 'GLP', 200, 20)) AS n_out_of_range,
    count(*) FILTER (ingested_at::DATE > data_final + 14) AS n_late, 50 * n_unresolved > n_rows AS alert
FROM resolve_municipality GROUP BY load_day
