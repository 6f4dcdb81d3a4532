avg(faithfulness) AS faithfulness, avg(answer_relevancy) AS answer_relevancy,
avg(context_precision) AS context_precision, avg(context_recall) AS context_recall
