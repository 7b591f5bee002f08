WITH RECURSIVE weeks AS (
    SELECT codigo_ibge, produto, if(z_score > 0, 'high', 'low') AS direction, data_inicial AS week,
        max(abs(z_score)) AS z
    FROM price_anomalies GROUP BY ALL
), chains AS (
    SELECT *, week AS first_week
    FROM weeks ANTI JOIN (SELECT * REPLACE (week + 7 AS week) FROM weeks) USING (codigo_ibge, produto, direction, week)
    UNION ALL
    SELECT w.*, first_week FROM chains c JOIN weeks w USING (codigo_ibge, produto, direction) WHERE w.week = c.week + 7
)
SELECT codigo_ibge, produto, direction, first_week, max(week) AS last_week, count(*)::INT AS n_weeks, max(z) AS peak_z
FROM chains GROUP BY ALL HAVING count(*) >= 3
