SELECT file_path, fonte, ano_mes, received_at, sha256(file_bytes) AS file_hash, octet_length(file_bytes) AS n_bytes
FROM landed_files
