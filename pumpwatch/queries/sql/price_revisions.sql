WITH versions AS (
    SELECT codigo_ibge, produto, data_inicial, ingested_at, max(preco_medio_revenda) AS price FROM resolved_only
    WHERE produto IS NOT NULL AND data_inicial IS NOT NULL AND preco_medio_revenda IS NOT NULL GROUP BY ALL
)
SELECT codigo_ibge, produto, data_inicial, ingested_at AS revised_at, lag(ingested_at) OVER loads AS previous_at,
    lag(price) OVER loads AS old_price, price AS new_price, price - old_price AS price_change
FROM versions WINDOW loads AS (PARTITION BY codigo_ibge, produto, data_inicial ORDER BY ingested_at)
QUALIFY price_change <> 0
