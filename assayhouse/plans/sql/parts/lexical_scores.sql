SELECT sample_id, 'faithfulness' AS metric_name, score FROM ({{lexical_faithfulness}})
UNION ALL SELECT sample_id, 'answer_relevancy', score FROM ({{lexical_answer_relevancy}})
UNION ALL SELECT sample_id, 'context_precision', score FROM ({{lexical_context_precision}})
UNION ALL SELECT sample_id, 'context_recall', score FROM ({{lexical_context_recall}})
