-- Every dependency report with its parsed body and its list of entries.
SELECT *, try_cast(body AS JSON) AS document,
       coalesce(CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                     WHEN json_exists(document, 'dependencies') THEN json_extract(document, '$.dependencies[*]')
                     ELSE json_extract(document, '$.vulnerabilities[*]') END, []) AS entries
FROM scan_reports
WHERE tool = 'dependency'
