SELECT run_id, model_name, status, updated_at FROM model_runs WHERE {{parts/is_stale}}
