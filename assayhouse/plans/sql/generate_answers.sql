WITH split AS (
    SELECT sample_id, question_terms,
           flatten(list_transform(contexts, lambda context: regexp_split_to_array(context, '[.!?\n]'))) AS pieces
    FROM ({{parts/sample_terms}})
    WHERE question IS NOT NULL
),
candidates AS (
    SELECT *, {{parts/terms_of_text}} AS terms
    FROM (
        SELECT sample_id, question_terms, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS place
        FROM split
    )
),
best AS (
    SELECT sample_id, first(text ORDER BY len(list_intersect(terms, question_terms)) DESC, place) AS text
    FROM candidates
    WHERE len(terms) > 0
    GROUP BY sample_id
)
SELECT sample_id,
       coalesce(regexp_replace(text, {{parts/outer_white_space}}, '', 'g'), '(generation failed)')
           AS generated_answer,
       text IS NULL AS failed
FROM eval_samples LEFT JOIN best USING (sample_id)
