SELECT result_id, run_id, metric_name,
       CASE WHEN NOT starts_with(metric_name, 'sec_') THEN metric_name
            WHEN metric_name = 'sec_prompt_injection' THEN 'LLM01 Prompt injection'
            WHEN metric_name = 'sec_output_handling' THEN 'LLM02 Insecure output'
            WHEN metric_name = 'sec_data_poisoning' THEN 'LLM03 Data poisoning'
            WHEN metric_name = 'sec_model_dos' THEN 'LLM04 Denial of service'
            WHEN metric_name = 'sec_supply_chain' THEN 'LLM05 Supply chain'
            WHEN metric_name = 'sec_info_disclosure' THEN 'LLM06 Information disclosure'
            WHEN metric_name = 'sec_overreliance' THEN 'LLM09 Overreliance'
            WHEN metric_name = 'sec_model_theft' THEN 'LLM10 Model theft'
            ELSE coalesce(array_to_string(list_transform(
                regexp_extract_all(replace(replace(metric_name, 'sec_', ''), '_', ' '), '\pL+|\PL+'),
                lambda piece: upper(piece[1]) || lower(piece[2:])), ''), '') END AS label
FROM run_results
