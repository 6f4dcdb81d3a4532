SELECT run_id, model_name, model_id, task_type, report_lifecycle, domain, validation,
       date_trunc('second', created_at) AS created_at,
       shown['faithfulness'] AS faithfulness, shown['answer_relevancy'] AS answer_relevancy,
       shown['context_precision'] AS context_precision, shown['context_recall'] AS context_recall,
       shown['ml_score'] AS ml_score
FROM ({{parts/run_metrics}}) JOIN ({{run_tags}}) USING (run_id)
WHERE status = 'completed' AND task_type <> 'security_eval'
