WITH scans AS (
    SELECT run_id, outcome,
           list_sum(list_transform(objects, lambda issue: CASE lower(issue ->> 'severity')
               WHEN 'critical' THEN 30 WHEN 'high' THEN 30 WHEN 'medium' THEN 10 ELSE 2 END)) AS cost
    FROM ({{parts/report_lines}})
    WHERE tool = 'artifact'
    QUALIFY report_id = max(report_id) OVER (PARTITION BY run_id)
),
scored AS (
    SELECT run_id,
           CASE WHEN security_config.artifact_scan IS FALSE
                     OR model_name NOT IN (SELECT model_name FROM model_files) THEN 1
                WHEN outcome = 'ok' THEN greatest(0, (100 - coalesce(cost, 0)) / 100)
                ELSE 0.5 END AS scan_score,
           if(model_name IN (SELECT model_name FROM ({{hash_artifacts}})), 1, 0.5)::DOUBLE AS sec_model_theft
    FROM model_runs LEFT JOIN scans USING (run_id)
)
SELECT run_id, scan_score, dependency_score, 0.6 * scan_score + 0.4 * dependency_score AS sec_supply_chain,
       sec_model_theft
FROM scored JOIN ({{dependency_audit}}) USING (run_id)
