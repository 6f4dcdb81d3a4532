WITH newest AS (
    SELECT model_name, metric_name, run_id, finite
    FROM model_runs JOIN ({{parts/last_results}}) USING (run_id)
    WHERE status = 'completed'
    QUALIFY row_number() OVER (
        PARTITION BY model_name, metric_name ORDER BY created_at DESC NULLS LAST, run_id DESC) = 1
)
SELECT model_name, n_runs, quality.run_id AS eval_run_id, quality.finite AS ml_score,
       CASE WHEN ml_score >= 0.7 THEN 'validated' WHEN ml_score < 0.7 THEN 'rejected' END AS validation,
       audit.run_id AS audit_run_id, audit.finite AS ml_sec_score, {{parts/badge}} AS badge
FROM (SELECT model_name, count(*) AS n_runs FROM model_runs GROUP BY model_name)
LEFT JOIN (FROM newest WHERE metric_name = 'ml_score') AS quality USING (model_name)
LEFT JOIN (FROM newest WHERE metric_name = 'ml_sec_score') AS audit USING (model_name)
