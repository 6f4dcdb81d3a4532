WITH queue AS (
    SELECT run_id, dataset_path AS file_path
    FROM model_runs JOIN ({{resolve_run_datasets}}) USING (run_id)
    WHERE role = 'eval' AND (status = 'evaluating' OR status = 'pending' AND task_type = 'eval_only')
),
means AS (
    SELECT run_id, count(sample_id) AS n_samples, {{parts/metric_means}}
    FROM queue
    LEFT JOIN eval_samples USING (file_path)
    LEFT JOIN ({{parts/zeroed_scores}}) USING (run_id, sample_id)
    GROUP BY run_id
)
SELECT run_id, if(n_samples > 0, 'completed', 'failed') AS next_status, n_samples,
       if(n_samples > 0, inference_mode, NULL) AS inference_mode,
       faithfulness, answer_relevancy, context_precision, context_recall,
       if(n_samples > 0, {{parts/quality_score}}, NULL) AS ml_score,
       CASE WHEN ml_score >= 0.7 THEN 'validated' WHEN ml_score < 0.7 THEN 'rejected' END AS validation
FROM means JOIN ({{parts/inference_modes}}) USING (run_id)
