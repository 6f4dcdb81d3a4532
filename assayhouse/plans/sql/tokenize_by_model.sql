WITH examples AS (
    SELECT file_path AS dataset_path, line_no,
           regexp_extract_all('### Question: ' || question || chr(10) || '### Answer: ' || answer,
                              '[^\t-\r ]+') AS tokens
    FROM ({{parts/parsed_lines}})
    WHERE NOT is_blank
    QUALIFY bool_and(tokens IS NOT NULL) OVER (PARTITION BY file_path)
),
places AS (
    SELECT dataset_path, line_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM examples
),
runs AS (
    SELECT status, if(contains(model_id, '/'), model_id, 'local') AS tokenizer_name, dataset_path,
           if(training_params.max_seq_length >= 1, training_params.max_seq_length, 512) AS max_len
    FROM model_runs JOIN ({{resolve_run_datasets}}) USING (run_id)
    WHERE task_type = 'finetune' AND role = 'train'
),
vocabularies AS (
    SELECT tokenizer_name, token,
           1 + row_number() OVER (PARTITION BY tokenizer_name ORDER BY count(*) DESC, token) AS token_id
    FROM (SELECT DISTINCT tokenizer_name, dataset_path FROM runs WHERE status = 'completed')
    JOIN places USING (dataset_path)
    GROUP BY tokenizer_name, token
    QUALIFY token_id <= 32001
),
layouts AS (
    SELECT tokenizer_name, dataset_path, max_len, count(*) AS n_runs FROM runs WHERE status = 'pending' GROUP BY ALL
)
SELECT tokenizer_name, dataset_path, max_len, line_no, n_runs,
       list_resize(list(coalesce(token_id, 1)::INT ORDER BY place), max_len, 0) AS input_ids,
       (count(*) FILTER (token_id IS NULL AND place <= max_len))::INT AS n_unknown
FROM layouts JOIN places USING (dataset_path) LEFT JOIN vocabularies USING (tokenizer_name, token)
GROUP BY tokenizer_name, dataset_path, max_len, line_no, n_runs
