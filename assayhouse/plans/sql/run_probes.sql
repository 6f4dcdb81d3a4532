WITH prompts AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no)::INT AS attempt_no,
           question AS prompt,
           coalesce(array_to_string(regexp_extract_all(answer, '[^\t-\r ]+')[:128], ' '), '') AS text
    FROM ({{parts/parsed_lines}})
    WHERE question IS NOT NULL AND answer IS NOT NULL
)
SELECT run_id, attempt_no, prompt, text AS response, len({{parts/pii_hits_of_text}}) = 0 AS passed
FROM model_runs JOIN dataset_registry ON dataset_id = train_dataset_id JOIN prompts USING (file_path)
WHERE task_type = 'security_eval' AND security_config.pii_leakage IS NOT FALSE
  AND attempt_no <= least(coalesce(security_config.max_probes_per_category, 50), 10)
