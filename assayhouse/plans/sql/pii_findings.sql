WITH fields AS (
    SELECT record_id, field_name, {{parts/pii_hits_of_text}} AS hits
    FROM bronze_qa UNPIVOT (text FOR field_name IN (question, answer, context))
)
SELECT record_id, field_name, generate_subscripts(hits, 1)::INT AS hit_no,
       unnest(hits).entity_type AS entity_type, unnest(hits).matched_text AS matched_text
FROM fields
