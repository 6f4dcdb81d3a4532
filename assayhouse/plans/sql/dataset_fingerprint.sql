SELECT file_path, n_lines, strlen(content) AS n_bytes, sha256(content)[:16] AS fingerprint
FROM (
    SELECT file_path, count(*) AS n_lines, string_agg(raw_line || chr(10), '' ORDER BY line_no) AS content
    FROM dataset_lines
    GROUP BY file_path
)
