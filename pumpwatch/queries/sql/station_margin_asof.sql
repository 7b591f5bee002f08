SELECT posto_id, q.produto, data_coleta, q.uf_sigla, valor_venda,
    if(data_coleta - w.data_inicial <= 28, w.data_inicial, NULL) AS wholesale_week,
    if(wholesale_week IS NULL, NULL, w.preco_medio_distribuicao) AS preco_medio_distribuicao,
    if(wholesale_week IS NULL, NULL, valor_venda - w.preco_medio_distribuicao) AS margem_absoluta
FROM station_quotes q
ASOF LEFT JOIN typed_wholesale w ON w.uf_sigla = q.uf_sigla AND w.produto = q.produto AND w.data_inicial <= data_coleta
