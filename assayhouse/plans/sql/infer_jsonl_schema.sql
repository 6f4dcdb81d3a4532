WITH fields AS (
    SELECT source_id, field.key AS field_name,
           if(field.type = 'UBIGINT' AND try_cast(field.value::VARCHAR AS BIGINT) IS NULL, 'DOUBLE', field.type)
               AS kind
    FROM ({{parts/parsed_lines}}), json_each(record) AS field
),
kinds AS (
    SELECT source_id, field_name, list(DISTINCT kind) FILTER (kind <> 'NULL') AS seen,
           count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null
    FROM fields
    GROUP BY ALL
)
SELECT source_id, field_name,
       CASE WHEN list_has_all(['BIGINT', 'UBIGINT'], seen) THEN 'bigint'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], seen) THEN 'double'
            WHEN seen = ['BOOLEAN'] THEN 'boolean'
            WHEN seen = ['ARRAY'] THEN 'array'
            WHEN seen = ['OBJECT'] THEN 'struct'
            ELSE 'string' END AS inferred_type,
       n_present, n_null
FROM kinds
