SELECT source_id, batch_id, count(*) AS n_rows,
       count(*) FILTER (question IS NULL OR trim(question, ' ') = '') AS bad_question,
       count(*) FILTER (answer IS NULL OR trim(answer, ' ') = '') AS bad_answer,
       count(*) FILTER (context IS NULL OR trim(context, ' ') = '') AS bad_context,
       count(*) FILTER (NOT {{parts/is_valid_row}}) AS bad_rows, bad_rows = 0 AS passed
FROM bronze_qa
GROUP BY source_id, batch_id
