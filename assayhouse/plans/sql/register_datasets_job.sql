WITH found AS (
    SELECT file_path, 'train' AS dataset_type, count(*) FILTER (NOT is_blank) AS row_count
    FROM ({{parts/parsed_lines}})
    GROUP BY file_path
    UNION ALL
    SELECT file_path, 'eval', count(*) FROM eval_samples GROUP BY file_path
),
candidates AS (
    SELECT regexp_replace(string_split(file_path, '/')[-1], '\.jsonl$', '') AS dataset_name, *
    FROM found
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY file_path, dataset_type) = 1
)
SELECT dataset_name, dataset_id, file_path, dataset_type, row_count, false AS is_new FROM dataset_registry
UNION ALL
SELECT dataset_name,
       (SELECT greatest(max(dataset_id), 0) FROM dataset_registry) + row_number() OVER (ORDER BY dataset_name),
       file_path, dataset_type, row_count, true
FROM candidates ANTI JOIN dataset_registry USING (dataset_name)
