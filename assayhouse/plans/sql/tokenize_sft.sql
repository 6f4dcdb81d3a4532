WITH prompts AS (SELECT record_id, regexp_extract_all(prompt, '[^\t-\r ]+') AS tokens FROM ({{format_sft_prompts}})),
places AS (SELECT record_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM prompts),
vocabulary AS (
    SELECT token, 1 + row_number() OVER (ORDER BY count(*) DESC, token) AS token_id
    FROM places
    GROUP BY token
    QUALIFY token_id <= 32001
),
encoded AS (
    SELECT record_id, list(coalesce(token_id, 1)::INT ORDER BY place) AS ids
    FROM places LEFT JOIN vocabulary USING (token)
    GROUP BY record_id
)
SELECT record_id, len(ids)::INT AS n_tokens, list_resize(ids, 512, 0) AS input_ids,
       list_resize(list_transform(ids, lambda id: 1), 512, 0) AS attention_mask, input_ids AS labels
FROM encoded
