-- The audit table without its JSON column.
SELECT 'not_null:' || dataset || '.' || column_name AS check_name, * EXCLUDE (dataset, column_name) FROM check_not_null
UNION ALL BY NAME
SELECT 'accepted_values:' || dataset || '.' || column_name AS check_name, bad_value, n_records
    FROM check_accepted_values
UNION ALL BY NAME SELECT 'unique' AS check_name, * FROM check_unique
UNION ALL BY NAME SELECT 'price_range' AS check_name, uf_sigla, produto, data_inicial FROM check_price_range
UNION ALL BY NAME SELECT 'match_rate' AS check_name FROM check_match_rate
