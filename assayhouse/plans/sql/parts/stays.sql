-- The first event of each unbroken stay of a run in a status, with the stay's end and length.
SELECT *, lead(event_ts) OVER (PARTITION BY run_id ORDER BY event_ts, event_id) AS ended_at,
       (epoch_us(ended_at) - epoch_us(event_ts)) / 1e6 AS seconds
FROM (
    SELECT run_id, event_id, event_ts, status,
           lag(status) OVER (PARTITION BY run_id ORDER BY event_ts, event_id) AS previous_status
    FROM (SELECT DISTINCT * FROM run_events WHERE event_type = 'status.set')
    WHERE run_id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM previous_status
)
