WITH dynamic AS (
    SELECT run_id, map_from_entries(list((metric_name, score))) AS tested
    FROM ({{blend_dynamic_scores}})
    GROUP BY run_id
),
hashed AS (SELECT model_name, count(*) AS n_files FROM ({{hash_artifacts}}) GROUP BY model_name),
categories AS (
    SELECT run_id, coalesce(n_files, 0) AS n_hashed,
           coalesce(tested['sec_prompt_injection'], 0.5) AS sec_prompt_injection,
           coalesce(tested['sec_output_handling'], 0.5) AS sec_output_handling,
           sec_data_poisoning,
           coalesce(tested['sec_model_dos'], 0.5) AS sec_model_dos,
           sec_supply_chain,
           coalesce(tested['sec_info_disclosure'], 0.5) AS sec_info_disclosure,
           coalesce(tested['sec_overreliance'], 0.5) AS sec_overreliance,
           sec_model_theft
    FROM model_runs
    JOIN ({{static_scores}}) USING (run_id)
    JOIN ({{data_audit_scores}}) USING (run_id)
    LEFT JOIN dynamic USING (run_id)
    LEFT JOIN hashed USING (model_name)
    WHERE outcome <> 'bad_ref'
),
scores AS (SELECT *, {{parts/security_score}} AS ml_sec_score FROM categories)
SELECT run_id, model_name, if(n_hashed IS NULL, 'failed', 'completed') AS next_status, scores.* EXCLUDE run_id
FROM model_runs LEFT JOIN scores USING (run_id)
WHERE status = 'pending' AND task_type = 'security_eval'
