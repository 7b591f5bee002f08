WITH prices AS (
    SELECT *, dense_rank() OVER (PARTITION BY produto ORDER BY data_inicial) AS week_no
    FROM current_prices WHERE preco_medio_revenda > 0
), links AS (
    SELECT a.produto, a.data_inicial, count(b.codigo_ibge) AS n_matched,
        coalesce(geomean(a.preco_medio_revenda / b.preco_medio_revenda), 1) AS link_ratio
    FROM prices a
    LEFT JOIN prices b ON (b.codigo_ibge, b.produto, b.week_no + 1) = (a.codigo_ibge, a.produto, a.week_no)
    GROUP BY a.produto, a.data_inicial
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY produto ORDER BY data_inicial) AS price_index FROM links
