SELECT run_id,
       if(task_type = 'finetune' AND model_name IN (SELECT model_name FROM model_files), 'model', 'dataset')
           AS inference_mode
FROM model_runs
