SELECT data_inicial, produto, avg(preco_medio_revenda) AS preco_medio_brasil,
    min(preco_minimo_revenda) AS preco_minimo_brasil, max(preco_maximo_revenda) AS preco_maximo_brasil
FROM resolved_only GROUP BY ALL ORDER BY data_inicial NULLS LAST, produto NULLS LAST
