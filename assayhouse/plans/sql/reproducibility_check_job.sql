SELECT run_id, lag(run_id) OVER history AS previous_run_id, model_name,
       train_lakehouse_ref.snapshot_id AS snapshot_id, lag(snapshot_id) OVER history AS previous_snapshot_id,
       CASE WHEN coalesce(snapshot_id, '') = '' OR coalesce(previous_snapshot_id, '') = '' THEN 'missing'
            WHEN snapshot_id <> previous_snapshot_id THEN 'mismatch'
            ELSE 'passed' END AS verdict
FROM model_runs
WHERE task_type = 'finetune'
WINDOW history AS (PARTITION BY model_name ORDER BY run_id)
QUALIFY previous_run_id IS NOT NULL
