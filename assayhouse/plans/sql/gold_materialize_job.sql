SELECT 'nessie' AS catalog_name, 'gold.qa_train_ready' AS table_name, 'main' AS ref_name,
       'snapshot-20250401000000' AS snapshot_id, snapshot_id AS catalog_commit_id, question, answer, context
FROM ({{silver_transform_job}})
