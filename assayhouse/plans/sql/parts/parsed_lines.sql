-- Every landed line: whether it is blank, its JSON object if it is one, and its string fields.
SELECT *,
       if(json_type(record, 'question') = 'VARCHAR', record ->> 'question', NULL) AS question,
       if(json_type(record, 'answer') = 'VARCHAR', record ->> 'answer', NULL) AS answer,
       if(json_type(record, 'context') = 'VARCHAR', record ->> 'context', NULL) AS context
FROM (
    SELECT *,
           regexp_full_match(raw_line, '[\t-\r\x{85}\pZ]*') AS is_blank,
           if(json_type(try_cast(raw_line AS JSON)) = 'OBJECT', try_cast(raw_line AS JSON), NULL) AS record
    FROM dataset_lines
)
