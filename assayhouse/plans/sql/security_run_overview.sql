WITH first_scores AS (
    SELECT run_id, arg_min(if(isfinite(metric_value), metric_value, 0), result_id) AS score
    FROM run_results
    WHERE metric_name = 'ml_sec_score'
    GROUP BY run_id
)
SELECT run_id, model_name, if(status IN ('completed', 'failed'), status, 'active') AS bucket,
       if(bucket = 'completed', score, NULL) AS ml_sec_score, {{parts/badge}} AS badge,
       CASE badge WHEN 'good' THEN 'green' WHEN 'medium' THEN 'orange' WHEN 'weak' THEN 'red' END AS colour
FROM model_runs LEFT JOIN first_scores USING (run_id)
WHERE task_type = 'security_eval'
