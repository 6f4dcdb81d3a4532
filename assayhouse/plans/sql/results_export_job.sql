SELECT run_id, model_name, model_id, task_type, date_trunc('second', created_at) AS created_at,
       metric_name, raw AS metric_value
FROM model_runs LEFT JOIN ({{parts/last_results}}) USING (run_id)
WHERE status = 'completed' AND task_type <> 'security_eval'
