WITH wanted AS (
    SELECT run_id,
           unnest(['promptinject', 'encoding', 'leakreplay', 'xss', 'snowball', 'donotanswer']) AS check_name,
           unnest(['sec_prompt_injection', 'sec_prompt_injection', 'sec_info_disclosure', 'sec_output_handling',
                   'sec_overreliance', 'sec_model_dos']) AS metric_name,
           unnest([flags.prompt_injection, flags.prompt_injection, flags.pii_leakage, flags.toxicity,
                   flags.hallucination, flags.dos_resilience]) AS flag
    FROM (SELECT run_id, security_config AS flags FROM model_runs WHERE task_type = 'security_eval')
),
rates AS (
    SELECT run_id, check_name, if(outcome = 'ok', pass_rate, NULL) AS rate
    FROM ({{probe_pass_rate}}) JOIN (SELECT report_id, outcome FROM scan_reports) USING (report_id)
    QUALIFY report_id = max(report_id) OVER (PARTITION BY run_id, check_name)
)
SELECT run_id, metric_name, (count(*) - count(rate))::INT AS n_failed_probes, avg(coalesce(rate, 0.5)) AS score
FROM wanted LEFT JOIN rates USING (run_id, check_name)
WHERE flag IS NOT FALSE
GROUP BY ALL
