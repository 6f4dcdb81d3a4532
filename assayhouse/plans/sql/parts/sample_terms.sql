-- Every sample with the terms of its texts, of each context, and of each statement.
SELECT *,
       list_transform([question, answer, ground_truth], lambda text: {{parts/terms_of_text}}) AS own,
       own[1] AS question_terms, own[2] AS answer_terms, own[3] AS truth_terms,
       list_transform(coalesce(contexts, []), lambda text: {{parts/terms_of_text}}) AS context_terms,
       list_transform(regexp_split_to_array(coalesce(answer, ''), '[.!?\n]'),
                      lambda text: {{parts/terms_of_text}}) AS answer_pieces,
       list_transform(regexp_split_to_array(coalesce(ground_truth, ''), '[.!?\n]'),
                      lambda text: {{parts/terms_of_text}}) AS truth_pieces
FROM eval_samples
