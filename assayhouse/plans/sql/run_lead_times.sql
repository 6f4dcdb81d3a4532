WITH milestones AS (
    SELECT run_id, min(event_ts) FILTER (event_type = 'run.created') AS created_at, epoch_us(created_at) AS created,
           epoch_us(min(event_ts) FILTER (event_type = 'run.training_done')) AS trained,
           epoch_us(min(event_ts) FILTER (event_type IN ('run.eval_passed', 'run.eval_rejected'))) AS evaluated,
           epoch_us(min(event_ts) FILTER (event_type IN ('release.approved', 'release.refused'))) AS decided
    FROM run_events
    GROUP BY run_id
),
steps AS (
    SELECT *,
           list_transform([trained - created, evaluated - coalesce(trained, created),
                           decided - coalesce(evaluated, trained, created), decided - created],
                          lambda micros: if(micros >= 0, micros / 1e6, NULL)) AS seconds
    FROM milestones
)
SELECT run_id, created_at, seconds[1] AS training_seconds, seconds[2] AS evaluation_seconds,
       seconds[3] AS approval_seconds, seconds[4] AS total_seconds
FROM steps
WHERE run_id IS NOT NULL AND created_at IS NOT NULL
