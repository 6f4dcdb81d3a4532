SELECT passed.event_id, passed.run_id, passed.event_ts AS passed_at,
       coalesce(replace(decided.event_type, 'release.', ''), 'waiting') AS review, decided.event_ts AS decided_at,
       (epoch_us(decided_at) - epoch_us(passed_at)) / 1e6 AS wait_seconds
FROM run_events AS passed
LEFT JOIN (FROM run_events WHERE event_type IN ('release.approved', 'release.refused')) AS decided
    ON decided.run_id = passed.run_id AND decided.event_ts >= passed.event_ts
WHERE passed.event_type = 'run.eval_passed' AND passed.run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passed.event_id ORDER BY decided.event_ts, decided.event_id) = 1
