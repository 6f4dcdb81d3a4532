SELECT run_id, model_name, date_trunc('second', created_at) AS created_at,
       coalesce(shown['sec_prompt_injection'], 0) AS sec_prompt_injection,
       coalesce(shown['sec_output_handling'], 0) AS sec_output_handling,
       coalesce(shown['sec_data_poisoning'], 0) AS sec_data_poisoning,
       coalesce(shown['sec_model_dos'], 0) AS sec_model_dos,
       coalesce(shown['sec_supply_chain'], 0) AS sec_supply_chain,
       coalesce(shown['sec_info_disclosure'], 0) AS sec_info_disclosure,
       coalesce(shown['sec_overreliance'], 0) AS sec_overreliance,
       coalesce(shown['sec_model_theft'], 0) AS sec_model_theft,
       coalesce(shown['ml_sec_score'], 0) AS ml_sec_score
FROM ({{parts/run_metrics}})
WHERE status = 'completed' AND task_type = 'security_eval'
