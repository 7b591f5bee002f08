WITH files AS (
    SELECT *, EXISTS (SELECT 1 FROM ingestion_log l WHERE l.file_hash = f.file_hash AND l.fonte = f.fonte) AS logged,
        first_value(file_path) OVER (PARTITION BY fonte, file_hash ORDER BY received_at, file_path) AS first_path
    FROM file_fingerprint f
)
SELECT file_path, fonte, file_hash, n_bytes,
    if(logged, 'logged', if(file_path = first_path, 'new', 'copy')) AS decision,
    if(decision = 'copy', first_path, NULL) AS copy_of
FROM files
