SELECT sample_id, len(question_terms)::INT AS n_question, len(answer_terms)::INT AS n_answer,
       len(list_intersect(question_terms, answer_terms))::INT AS n_shared,
       if(n_question * n_answer = 0, 'NaN'::DOUBLE, n_shared / sqrt(n_question * n_answer)) AS score
FROM ({{parts/sample_terms}})
