WITH checked AS (
    SELECT source_id, {{parts/is_valid_row}} AS passes,
           len(flatten(list_transform([trim(question, ' '), trim(answer, ' '), trim(context, ' ')],
                                      lambda text: {{parts/pii_hits_of_text}}))) AS n_hits
    FROM bronze_qa
)
SELECT source_id, count(*) AS n_rows, count(*) FILTER (passes) AS n_passing,
       sum(if(passes, n_hits, 0))::BIGINT AS n_findings,
       count(*) FILTER (passes AND n_hits > 0) AS n_rows_with_pii,
       if(n_passing = 0, 1, greatest(0, 1 - 0.5 * n_findings / (3 * n_passing))) AS pii_score
FROM checked
GROUP BY source_id
