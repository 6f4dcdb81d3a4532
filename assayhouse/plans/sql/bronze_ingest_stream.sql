SELECT file_path, line_no,
       record ->> 'question' AS question, record ->> 'answer' AS answer, record ->> 'context' AS context,
       record IS NULL AS is_corrupt, landed_at AS ingestion_ts, source_id, batch_id
FROM ({{parts/parsed_lines}})
WHERE NOT is_blank
