SELECT run_id, model_name, status AS old_status, if(status = 'failed', 'failed', 'stale') AS reason,
       'pending' AS status, {{parts/now}} AS updated_at, finished_at
FROM model_runs
WHERE status = 'failed' OR {{parts/is_stale}}
