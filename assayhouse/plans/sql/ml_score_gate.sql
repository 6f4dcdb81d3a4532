WITH metrics AS (
    PIVOT (SELECT run_id, metric_name, finite FROM ({{parts/last_results}}))
    ON metric_name IN ('faithfulness', 'answer_relevancy', 'context_precision', 'context_recall')
    USING first(finite)
)
SELECT run_id, list_count([faithfulness, answer_relevancy, context_precision, context_recall])::INT AS n_metrics,
       {{parts/quality_score}} AS ml_score, if(ml_score >= 0.7, 'validated', 'rejected') AS validation
FROM metrics
WHERE n_metrics > 0
