SELECT * FROM resolve_municipality WHERE codigo_ibge IS NOT NULL
