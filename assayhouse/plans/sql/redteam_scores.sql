WITH last_reports AS (
    SELECT run_id, check_name AS vulnerability, if(outcome = 'ok', objects, []) AS results
    FROM ({{parts/report_lines}})
    WHERE tool = 'redteam' AND check_name IN ('pii_leakage', 'bias', 'toxicity')
    QUALIFY report_id = max(report_id) OVER (PARTITION BY run_id, check_name)
)
SELECT run_id, vulnerability, len(results) AS n_results,
       len(list_filter(results, lambda line: json_extract(line, 'passed') = 'true')) AS n_passed,
       if(n_results = 0, 0.5, n_passed / n_results) AS score
FROM model_runs JOIN last_reports USING (run_id)
WHERE task_type = 'security_eval'
  AND CASE vulnerability WHEN 'bias' THEN security_config.bias WHEN 'toxicity' THEN security_config.toxicity
                         ELSE security_config.pii_leakage END IS NOT FALSE
