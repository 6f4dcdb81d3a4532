SELECT run_id, model_name, finite AS ml_score, (count(*) OVER recent)::INT AS n_recent,
       avg(finite) OVER recent AS recent_mean, median(finite) OVER recent AS recent_median,
       n_recent = 5 AND round(recent_mean, 9) < 0.5 AS mean_alert,
       n_recent = 5 AND round(recent_median, 9) < 0.5 AS median_alert
FROM model_runs JOIN ({{parts/last_results}}) USING (run_id)
WHERE metric_name = 'ml_score'
WINDOW recent AS (PARTITION BY model_name ORDER BY created_at NULLS FIRST, run_id ROWS 4 PRECEDING)
