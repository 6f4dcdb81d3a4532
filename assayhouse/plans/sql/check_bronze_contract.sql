SELECT file_path, field_name, count(record) AS n_records,
       count(record) - count(json_type(record, field_name)) AS n_absent,
       count(*) FILTER (json_type(record, field_name) = 'NULL') AS n_null,
       count(*) FILTER (json_type(record, field_name) NOT IN ('NULL', 'VARCHAR')) AS n_wrong_type,
       CASE WHEN n_absent = n_records THEN 'missing_column'
            WHEN n_wrong_type > 0 THEN 'wrong_type'
            WHEN n_absent + n_null > 0 THEN 'has_nulls'
            ELSE 'ok' END AS verdict
FROM (SELECT *, unnest(['question', 'answer', 'context']) AS field_name FROM ({{parts/parsed_lines}}))
GROUP BY file_path, field_name
