WITH last_reports AS (
    SELECT run_id,
           if(outcome = 'ok'
                  AND (document IS NOT NULL OR regexp_full_match(coalesce(body, ''), '[\t-\r\x{85}\pZ]*')),
              list_filter(entries, lambda entry: json_array_length(entry, '$.vulns') > 0), NULL) AS vulnerable
    FROM ({{parts/dependency_reports}})
    QUALIFY report_id = max(report_id) OVER (PARTITION BY run_id)
)
SELECT run_id, len(vulnerable)::INT AS n_vulnerable,
       if(vulnerable IS NULL, 0.5, greatest(0, (10 - n_vulnerable) / 10)) AS dependency_score,
       list_transform(vulnerable[:10], lambda entry: printf(
           '%s==%s (%s)',
           if(json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', '?'),
           if(json_type(entry, '$.version') = 'VARCHAR', entry ->> '$.version', '?'),
           if(json_type(entry, '$.vulns[0].id') = 'VARCHAR', entry ->> '$.vulns[0].id', '?'))) AS listed
FROM model_runs LEFT JOIN last_reports USING (run_id)
WHERE task_type = 'security_eval'
