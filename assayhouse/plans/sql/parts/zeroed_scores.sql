SELECT run_id, sample_id,
       if(isnan(faithfulness), 0, faithfulness) AS faithfulness,
       if(isnan(answer_relevancy), 0, answer_relevancy) AS answer_relevancy,
       if(isnan(context_precision), 0, context_precision) AS context_precision,
       if(isnan(context_recall), 0, context_recall) AS context_recall
FROM ({{score_samples}})
