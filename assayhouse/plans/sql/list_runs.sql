WITH nested AS (
    SELECT run_id, list({'metric_name': metric_name, 'metric_value': metric_value} ORDER BY result_id) AS results
    FROM run_results
    GROUP BY run_id
)
SELECT run_id, experiment_name, model_name, task_type, status, created_at, coalesce(results, []) AS results,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, run_id DESC) AS list_pos,
       row_number() OVER (PARTITION BY status ORDER BY created_at DESC NULLS LAST, run_id DESC) AS status_pos
FROM model_runs LEFT JOIN nested USING (run_id)
