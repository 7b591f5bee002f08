WITH feeds AS (
    SELECT (data_inicial, data_final, uf_sigla, produto)::VARCHAR AS grain,
        if(max(ingested_at) < '2025-10-01', 'kept', if(min(ingested_at) < '2025-10-01', 'updated', 'inserted'))
            AS action
    FROM resolved_only GROUP BY grain
)
SELECT s.*, action AS refresh_action
FROM state_weekly_prices s JOIN feeds ON grain = (data_inicial, data_final, uf_sigla, produto)::VARCHAR
