WITH stays AS ({{parts/stays}})
SELECT 'evaluation_timeout' AS alert_type, event_id, run_id, event_ts,
       (epoch_us(coalesce(ended_at, {{parts/now}})) - epoch_us(event_ts)) / 1e6 AS duration_seconds
FROM stays
WHERE status = 'evaluating' AND duration_seconds > 3600
UNION ALL
SELECT 'training_failed', event_id, run_id, event_ts, NULL
FROM stays
WHERE status = 'failed' AND previous_status = 'training'
UNION ALL
SELECT 'dead_letter', event_id, run_id, event_ts, NULL
FROM (SELECT DISTINCT * FROM run_events WHERE event_type = 'delivery.failed' AND failed_event_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY failed_event_id ORDER BY event_ts, event_id) = 3
