SELECT run_id, sample_id, question, answers.answer AS model_answer, coalesce(ground_truth, '') AS ground_truth,
       faithfulness, answer_relevancy, context_precision, context_recall
FROM ({{replace_answers}}) AS answers
JOIN ({{parts/zeroed_scores}}) USING (run_id, sample_id)
JOIN eval_samples USING (sample_id)
WHERE inference_mode = 'model'
