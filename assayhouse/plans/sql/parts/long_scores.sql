SELECT * FROM ({{score_samples}})
UNPIVOT (score FOR metric_name IN (faithfulness, answer_relevancy, context_precision, context_recall))
