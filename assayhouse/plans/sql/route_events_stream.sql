SELECT DISTINCT event_id, subscription, run_id, event_type, event_ts
FROM (
    SELECT *, event_type = 'run.created' AS is_creation,
           unnest([if(is_creation AND payload.task_type = 'finetune', 'training', NULL),
                   if(is_creation AND payload.task_type = 'eval_only' OR event_type = 'run.training_done',
                      'evaluation', NULL),
                   if(is_creation, 'release', NULL),
                   if(event_type IN ('run.eval_passed', 'run.eval_rejected'), 'notification', NULL)])
               AS subscription
    FROM run_events
)
WHERE subscription IS NOT NULL
