WITH judged AS (
    SELECT sample_id,
           list_transform(context_terms, lambda known: len(truth_terms) > 0
               AND 2 * len(list_intersect(truth_terms, known)) >= len(truth_terms)) AS verdicts
    FROM ({{parts/sample_terms}})
)
SELECT sample_id, len(verdicts)::INT AS n_contexts, len(list_filter(verdicts, lambda v: v))::INT AS n_relevant,
       {{parts/average_precision}} AS score
FROM judged
