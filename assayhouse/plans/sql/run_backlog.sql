SELECT run_id,
       CASE WHEN status = 'evaluating' OR task_type = 'eval_only' THEN 'evaluation'
            WHEN task_type = 'finetune' THEN 'training'
            ELSE 'audit' END AS queue,
       row_number() OVER (
           PARTITION BY queue ORDER BY status = 'evaluating', created_at DESC NULLS LAST, run_id DESC) AS queue_pos,
       model_name, created_at
FROM model_runs
WHERE status = 'evaluating' OR status = 'pending' AND task_type IN ('finetune', 'eval_only', 'security_eval')
