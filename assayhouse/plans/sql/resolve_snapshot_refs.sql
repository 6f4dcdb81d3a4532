WITH refs AS ({{parts/column_refs}})
SELECT run_id, role, dataset_path, error FROM ({{parts/checked_refs}})
