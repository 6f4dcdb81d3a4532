WITH usable AS (SELECT * FROM ({{parts/dependency_reports}}) WHERE outcome = 'ok' AND document IS NOT NULL),
packages AS (
    SELECT report_id, entry ->> 'name' AS name, entry ->> 'version' AS version,
           bool_or(json_array_length(entry, '$.vulns') > 0) AS is_reported
    FROM (SELECT report_id, unnest(entries) AS entry FROM usable)
    WHERE json_type(entry, '$.name') = 'VARCHAR' AND json_type(entry, '$.version') = 'VARCHAR'
    GROUP BY ALL
),
marked AS (SELECT *, bool_or(is_reported) OVER (PARTITION BY name, version) AS is_known FROM packages)
SELECT run_id, report_id, count(name)::INT AS n_packages, count(*) FILTER (is_reported)::INT AS n_reported,
       count(*) FILTER (is_known)::INT AS n_known, greatest(0, (10 - n_known) / 10) AS score_now
FROM (SELECT run_id, max(report_id) AS report_id FROM usable GROUP BY run_id) LEFT JOIN marked USING (report_id)
GROUP BY run_id, report_id
