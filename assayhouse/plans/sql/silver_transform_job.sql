SELECT record_id, trim(question, ' ') AS question, trim(answer, ' ') AS answer, trim(context, ' ') AS context,
       source_id, batch_id, ingestion_ts
FROM bronze_qa
WHERE source_id NOT IN (SELECT source_id FROM bronze_qa WHERE NOT {{parts/is_valid_row}})
