WITH offers AS (
    SELECT DISTINCT ON (codigo_ibge, produto, data_inicial, posto_id) * FROM station_quotes ORDER BY data_coleta DESC
)
SELECT codigo_ibge, produto, data_inicial, (row_number() OVER (market ORDER BY valor_venda, posto_id))::INT AS rank_no,
    posto_id, bandeira, valor_venda, (max(valor_venda) OVER market - valor_venda)::DECIMAL(10, 3) AS saving,
    count(*) OVER market AS n_stations
FROM offers WINDOW market AS (PARTITION BY codigo_ibge, produto, data_inicial) QUALIFY rank_no <= 3
