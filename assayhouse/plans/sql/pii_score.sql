WITH tallies AS (
    SELECT file_path,
           bool_or(NOT is_blank AND (record IS NULL OR NOT list_has_all(
               ['VARCHAR', 'NULL'], json_type(record, ['question', 'answer', 'context'])))) AS is_unreadable,
           sum(len(list_filter([question, answer, context], lambda text: text <> ''))) AS fields,
           sum(len(flatten(list_transform([question, answer, context], lambda text: {{parts/pii_hits_of_text}}))))
               AS findings
    FROM ({{parts/parsed_lines}})
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN fields IS NULL THEN 'missing' WHEN is_unreadable THEN 'unreadable' ELSE 'ok' END AS status,
       if(status = 'ok', fields, NULL)::BIGINT AS n_fields, if(status = 'ok', findings, NULL)::BIGINT AS n_findings,
       CASE WHEN status <> 'ok' THEN 0.5 WHEN fields = 0 THEN 1 ELSE greatest(0, 1 - 0.5 * findings / fields) END
           AS pii_score
FROM ({{parts/training_files}}) LEFT JOIN tallies USING (file_path)
