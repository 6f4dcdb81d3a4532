WITH updates AS ({{parts/run_updates}}),
created AS (
    SELECT run_id, min(event_ts) AS created_at
    FROM run_events
    WHERE event_type = 'run.created' AND run_id IS NOT NULL
    GROUP BY run_id
)
SELECT run_id, coalesce(status, 'pending') AS status, created_at, coalesce(updated_at, created_at) AS updated_at,
       finished_at, tracker_run_id, registry_name, registry_version
FROM created FULL JOIN ({{parts/folded_updates}}) USING (run_id)
