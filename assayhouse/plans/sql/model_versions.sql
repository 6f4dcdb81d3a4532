WITH trained AS (
    SELECT run_id, model_name, min(event_ts) AS trained_at
    FROM model_runs JOIN run_events USING (run_id)
    WHERE task_type = 'finetune' AND event_type = 'run.training_done'
    GROUP BY ALL
)
SELECT run_id, model_name, row_number() OVER (PARTITION BY model_name ORDER BY trained_at, run_id) AS version,
       trained_at, version = count(*) OVER (PARTITION BY model_name) AS is_latest
FROM trained
