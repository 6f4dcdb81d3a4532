SELECT sample_id,
       concat('Context: ', array_to_string(contexts, chr(10)), chr(10), chr(10), 'Question: ', question,
              chr(10), chr(10), 'Answer:') AS prompt,
       len(regexp_extract_all(prompt, '[^\t-\r ]+'))::INT AS n_tokens,
       least(n_tokens, 462) AS input_len, 512 - input_len AS max_new_tokens
FROM eval_samples
