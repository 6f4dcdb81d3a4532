SELECT model_name, rel_path, octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
FROM model_files
WHERE regexp_matches(rel_path, '[^/]\.(safetensors|bin|json|model|py)$')
