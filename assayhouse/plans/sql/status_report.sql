WITH entries AS (
    SELECT run_id,
           list(metric_name || '=' || if(isnan(metric_value), 'nan', printf('%.3f', metric_value + 1e-9))
                ORDER BY result_id) AS texts
    FROM run_results
    GROUP BY run_id
)
SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS report_pos, model_name, task_type, status,
       concat(array_to_string(texts[:5], ' | '), if(len(texts) > 5, printf(' (+%d)', len(texts) - 5), ''))
           AS summary,
       {{parts/is_stale}} AS is_stale, coalesce(error_message <> '', false) AS has_error,
       CASE status WHEN 'pending' THEN 0 WHEN 'training' THEN 0.33 WHEN 'security_scanning' THEN 0.5
                   WHEN 'evaluating' THEN 0.66 WHEN 'completed' THEN 1 WHEN 'failed' THEN 1 END::DOUBLE AS progress
FROM model_runs LEFT JOIN entries USING (run_id)
