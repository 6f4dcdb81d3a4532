-- Any creation event may open a release. When all arrive together, the earliest does.
SELECT run_id, event_id, event_ts AS opened_at, model_name, task_type
FROM run_events LEFT JOIN model_runs USING (run_id)
WHERE event_type = 'run.created' AND run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_ts, event_id) = 1
