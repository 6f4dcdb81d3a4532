SELECT run_id, sample_id, inference_mode,
       if(inference_mode = 'model', coalesce(model_answer, '(generation failed)'), samples.answer) AS answer,
       samples.answer AS original_answer
FROM ({{parts/latest_replies}})
JOIN ({{parts/inference_modes}}) USING (run_id)
JOIN eval_samples AS samples USING (sample_id)
