SELECT codigo_ibge, count(*) AS n_records FROM municipality_dimension GROUP BY ALL HAVING count(codigo_ibge) > 1
