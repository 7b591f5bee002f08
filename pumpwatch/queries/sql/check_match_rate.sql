SELECT count(*) AS total, count(*) - count(codigo_ibge) AS nao_resolvidos
FROM resolve_municipality HAVING 50 * nao_resolvidos > total
