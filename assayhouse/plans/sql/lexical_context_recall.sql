WITH claims AS (
    SELECT sample_id, truth_pieces AS pieces, flatten(context_terms) AS known FROM ({{parts/sample_terms}})
)
{{parts/statement_support}}
