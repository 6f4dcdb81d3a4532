WITH categories AS (
    PIVOT (SELECT run_id, metric_name, finite FROM ({{parts/last_results}}))
    ON metric_name IN ('sec_prompt_injection', 'sec_output_handling', 'sec_data_poisoning', 'sec_model_dos',
                       'sec_supply_chain', 'sec_info_disclosure', 'sec_overreliance', 'sec_model_theft')
    USING first(finite)
)
SELECT run_id, list_count([*COLUMNS('^sec_')])::INT AS n_categories, {{parts/security_score}} AS ml_sec_score
FROM model_runs LEFT JOIN categories USING (run_id)
WHERE task_type = 'security_eval'
