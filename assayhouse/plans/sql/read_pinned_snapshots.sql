WITH refs AS ({{parts/column_refs}}),
pins AS (
    SELECT table_name, snapshot_id, role, dataset_path AS file_path, count(*) AS n_runs
    FROM ({{parts/checked_refs}})
    WHERE error IS NULL
    GROUP BY ALL
),
contents AS (
    SELECT 'train' AS role, file_path, line_no AS row_no, question, answer
    FROM ({{parts/parsed_lines}})
    WHERE record IS NOT NULL
    UNION ALL
    SELECT 'eval', file_path, sample_id, question, answer FROM eval_samples
)
SELECT table_name, snapshot_id, role, row_no, question, answer, n_runs
FROM pins JOIN contents USING (role, file_path)
