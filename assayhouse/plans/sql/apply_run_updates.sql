WITH updates AS (
    SELECT events.*
    FROM ({{parts/run_updates}}) AS events JOIN model_runs USING (run_id)
    WHERE updated_at IS NULL OR event_ts > updated_at
)
SELECT run_id, coalesce(fresh.status, runs.status) AS status,
       coalesce(fresh.updated_at, runs.updated_at) AS updated_at,
       coalesce(fresh.finished_at, runs.finished_at) AS finished_at,
       coalesce(fresh.tracker_run_id, runs.tracker_run_id) AS tracker_run_id,
       coalesce(fresh.registry_name, runs.registry_name) AS registry_name,
       coalesce(fresh.registry_version, runs.registry_version) AS registry_version,
       coalesce(n_applied, 0) AS n_applied
FROM model_runs AS runs LEFT JOIN ({{parts/folded_updates}}) AS fresh USING (run_id)
