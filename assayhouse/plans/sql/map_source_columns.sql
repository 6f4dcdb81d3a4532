SELECT file_path, line_no, source_id,
       record ->> if(starts_with(source_id, 'ext_'), 'prompt', 'question') AS question,
       record ->> if(starts_with(source_id, 'ext_'), 'response', 'answer') AS answer,
       record ->> if(starts_with(source_id, 'ext_'), 'passage', 'context') AS context
FROM ({{parts/parsed_lines}})
WHERE record IS NOT NULL
