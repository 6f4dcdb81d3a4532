SELECT run_id, unnest(['train', 'eval']) AS role, unnest([train_lakehouse_ref, eval_lakehouse_ref]) AS pin
FROM model_runs
