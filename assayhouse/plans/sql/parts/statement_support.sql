-- The supported share of statements in a relation claims(sample_id, pieces, known).
SELECT sample_id, len(list_filter(pieces, lambda piece: len(piece) > 0))::INT AS n_statements,
       len(list_filter(pieces, lambda piece: len(piece) > 0
                                             AND 2 * len(list_intersect(piece, known)) >= len(piece)))::INT
           AS n_supported,
       if(n_statements = 0, 'NaN'::DOUBLE, n_supported / n_statements) AS score
FROM claims
