SELECT run_id, if(task_type = 'security_eval', 'security', 'evaluation') AS board, model_name,
       if(board = 'security',
          ['sec_prompt_injection', 'sec_output_handling', 'sec_data_poisoning', 'sec_model_dos',
           'sec_supply_chain', 'sec_info_disclosure', 'sec_overreliance', 'sec_model_theft',
           'sec_prompt_injection'],
          ['faithfulness', 'answer_relevancy', 'context_precision', 'context_recall', 'ml_score', 'faithfulness'])
           AS axes,
       list_transform(axes, lambda axis: if(task_type = 'security_eval', coalesce(finite[axis], 0), shown[axis]))
           AS scores
FROM ({{parts/run_metrics}})
WHERE status = 'completed'
