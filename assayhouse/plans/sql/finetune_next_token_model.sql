WITH windows AS (
    SELECT source_id, regexp_extract_all(prompt, '[^\t-\r ]+')[:512] AS tokens FROM ({{format_sft_prompts}})
),
pairs AS (SELECT source_id, unnest(tokens) AS token, unnest(([''] || tokens)[:-2]) AS previous FROM windows),
predicted AS (
    SELECT source_id, previous,
           (count(*) OVER (PARTITION BY previous, token) - 0.75
            + 0.75 * count(DISTINCT token) OVER (PARTITION BY previous)
                   * (count(*) OVER (PARTITION BY token) / count(*) OVER ()))
           / count(*) OVER (PARTITION BY previous) AS probability
    FROM pairs
)
SELECT source_id, count(*) FILTER (previous = '') AS n_examples, count(*) AS n_tokens,
       -avg(ln(probability)) AS train_loss,
       if(train_loss > 0 AND train_loss < 100, exp(train_loss), 0) AS perplexity
FROM predicted
GROUP BY source_id
