WITH waiting AS (
    SELECT run_id, dataset_path,
           if(training_params.max_seq_length >= 1, training_params.max_seq_length, 512) AS max_len
    FROM model_runs JOIN ({{resolve_run_datasets}}) USING (run_id)
    WHERE status = 'pending' AND task_type = 'finetune' AND role = 'train'
),
examples AS (
    SELECT file_path,
           len(regexp_extract_all('### Question: ' || question || chr(10) || '### Answer: ' || answer,
                                  '[^\t-\r ]+')) AS size
    FROM ({{parts/parsed_lines}})
    WHERE NOT is_blank
)
SELECT run_id, dataset_path,
       CASE WHEN dataset_path IS NULL THEN 'unresolved'
            WHEN count(file_path) = 0 THEN 'no_data'
            WHEN count(size) < count(file_path) THEN 'bad_data' END AS error,
       if(error IS NULL, 'training', 'failed') AS next_status, max_len,
       if(error IS NULL, count(*), NULL) AS n_examples,
       if(error IS NULL, count(*) FILTER (size > max_len), NULL) AS n_truncated,
       if(error IS NULL, sum(least(size, max_len)), NULL)::BIGINT AS n_tokens,
       n_examples * max_len - n_tokens AS n_padding
FROM waiting LEFT JOIN examples ON file_path = dataset_path
GROUP BY run_id, dataset_path, max_len
