SELECT report_id, run_id, check_name,
       len(list_filter(objects, lambda line: json_exists(line, 'status'))) AS n_counted,
       len(list_filter(objects, lambda line: (line ->> 'status') = 'pass')) AS n_passed,
       if(n_counted = 0, 0.5, n_passed / n_counted) AS pass_rate
FROM ({{parts/report_lines}})
WHERE tool = 'probe'
