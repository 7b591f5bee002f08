WITH means AS (
    SELECT * FROM (SELECT data_inicial AS week, produto AS product, preco_medio_brasil AS mean
        FROM national_price_series)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.week AS data_inicial, product AS produto, a.mean AS preco_medio_brasil,
    a.mean / nullif(max(b.mean) FILTER (b.week = a.week - 7), 0) AS week_ratio,
    a.mean / nullif(max(b.mean) FILTER (b.week = a.week - 364), 0) AS year_ratio,
    avg(b.mean) FILTER (b.week >= a.week - 21) AS moving_mean,
    (count(*) FILTER (b.week >= a.week - 21))::INT AS n_weeks
FROM means a JOIN means b USING (product) WHERE b.week <= a.week GROUP BY a.week, product, a.mean
