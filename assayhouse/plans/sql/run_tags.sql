WITH domains AS (
    SELECT dataset_id,
           CASE WHEN contains(lower(dataset_name), 'medical') THEN 'medic'
                WHEN contains(lower(dataset_name), 'legal') THEN 'legal' END AS tag
    FROM dataset_registry
),
verdicts AS (
    SELECT run_id, arg_min(metric_value, result_id) AS score,
           if(isfinite(score) AND score >= 0.7, 'validated', 'rejected') AS validation
    FROM run_results
    WHERE metric_name = 'ml_score'
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN status IN ('training', 'evaluating') THEN status
            WHEN status = 'completed' AND task_type = 'finetune' THEN 'finetuned'
            WHEN status = 'completed' AND task_type = 'eval_only' THEN 'completed' END AS lifecycle,
       CASE WHEN registry_version <> '' THEN 'finetuned' WHEN task_type = 'finetune' THEN 'trained' END
           AS report_lifecycle,
       coalesce(of_training.tag, of_evaluation.tag) AS domain, validation
FROM model_runs
LEFT JOIN verdicts USING (run_id)
LEFT JOIN domains AS of_training ON of_training.dataset_id = train_dataset_id
LEFT JOIN domains AS of_evaluation ON of_evaluation.dataset_id = eval_dataset_id
