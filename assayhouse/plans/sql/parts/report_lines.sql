-- Every tool report with the lines of its body that are JSON objects.
SELECT *,
       list_filter(list_transform(string_split(coalesce(body, ''), chr(10)), lambda line: try_cast(line AS JSON)),
                   lambda line: json_type(line) = 'OBJECT') AS objects
FROM scan_reports
