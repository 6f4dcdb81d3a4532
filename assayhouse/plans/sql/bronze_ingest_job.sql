SELECT question, answer, context, NULL::VARCHAR AS corrupt_record, ingestion_ts, source_id, batch_id
FROM bronze_qa
UNION ALL
SELECT record ->> 'question', record ->> 'answer', record ->> 'context', if(record IS NULL, raw_line, NULL),
       landed_at, source_id, batch_id
FROM ({{parts/parsed_lines}})
WHERE NOT is_blank
