WITH prices AS (
    SELECT *, preco_medio_revenda AS weekly, NULL AS monthly FROM current_prices
    UNION ALL
    SELECT *, NULL, preco_medio_revenda
    FROM (WITH weekly_prices AS (SELECT * FROM monthly_prices) SELECT * FROM ({current_prices}))
)
SELECT codigo_ibge, produto, date_trunc('month', data_inicial)::DATE AS month_start,
    avg(weekly) AS weekly_price, avg(monthly) AS monthly_price, count(weekly) AS n_weeks,
    CASE WHEN count(monthly) = 0 THEN 'weekly_only' WHEN count(weekly) = 0 THEN 'monthly_only'
         WHEN 50 * abs(sum(monthly) * count(weekly) - sum(weekly) * count(monthly)) > abs(sum(weekly)) * count(monthly)
         THEN 'differs' ELSE 'agrees' END AS status
FROM prices GROUP BY ALL
