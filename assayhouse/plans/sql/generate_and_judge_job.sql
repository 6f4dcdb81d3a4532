WITH generated AS (
    SELECT * REPLACE (generated_answer AS answer) FROM eval_samples JOIN ({{generate_answers}}) USING (sample_id)
),
scores AS (
    SELECT 'dataset' AS inference_mode, * FROM ({{parts/lexical_scores}})
    UNION ALL
    SELECT 'model', * FROM (WITH eval_samples AS (FROM generated) {{parts/lexical_scores}})
),
queue AS (
    SELECT run_id, next_status, n_samples, inference_mode, metric_flags AS flags, dataset_path AS file_path
    FROM ({{evaluation_job}}) JOIN model_runs USING (run_id) JOIN ({{resolve_run_datasets}}) USING (run_id)
    WHERE role = 'eval'
),
means AS (
    SELECT run_id, any_value(n_failed) AS n_failed, map_from_entries(list((metric_name, mean))) AS by_name
    FROM (
        SELECT run_id, metric_name, avg(if(isnan(score), 0, score)) AS mean,
               count(*) FILTER (failed AND inference_mode = 'model') AS n_failed
        FROM queue JOIN generated USING (file_path) JOIN scores USING (inference_mode, sample_id)
        GROUP BY run_id, metric_name
    )
    GROUP BY run_id
)
SELECT run_id, next_status, n_samples, inference_mode, n_failed,
       if(flags.faithfulness IS FALSE, NULL, by_name['faithfulness']) AS faithfulness,
       if(flags.answer_relevancy IS FALSE, NULL, by_name['answer_relevancy']) AS answer_relevancy,
       if(flags.context_precision IS FALSE, NULL, by_name['context_precision']) AS context_precision,
       if(flags.context_recall IS FALSE, NULL, by_name['context_recall']) AS context_recall,
       if(n_samples > 0, {{parts/quality_score}}, NULL) AS ml_score,
       CASE WHEN ml_score >= 0.7 THEN 'validated' WHEN ml_score < 0.7 THEN 'rejected' END AS validation
FROM queue LEFT JOIN means USING (run_id)
