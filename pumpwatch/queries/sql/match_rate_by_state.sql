SELECT data_inicial, uf_sigla, count(*) AS n_rows, count(*) FILTER (metodo_match = 'direto') AS n_direct,
    count(*) FILTER (metodo_match = 'exception_dict') AS n_exception,
    count(*) FILTER (metodo_match = 'nao_resolvido') AS n_unresolved,
    n_unresolved / n_rows AS unresolved_rate, 50 * n_unresolved > n_rows AS over_limit
FROM resolve_municipality GROUP BY data_inicial, uf_sigla
