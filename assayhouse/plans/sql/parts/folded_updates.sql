-- What the rows of a relation named updates leave behind for each run.
SELECT run_id, count(*) AS n_applied, max(event_ts) AS updated_at,
       max(event_ts) FILTER (new_status IN ('completed', 'failed')) AS finished_at,
       arg_max(new_status, (event_ts, event_id)) AS status,
       arg_max(new_tracking.tracker_run_id, (event_ts, event_id)) AS tracker_run_id,
       arg_max(new_tracking.registry_name, (event_ts, event_id)) AS registry_name,
       arg_max(new_tracking.registry_version, (event_ts, event_id)) AS registry_version
FROM updates
GROUP BY run_id
