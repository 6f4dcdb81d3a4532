SELECT DISTINCT run_id, event_id, event_ts,
       if(event_type = 'status.set', status, NULL) AS new_status,
       if(event_type = 'tracking.set', tracking, NULL) AS new_tracking
FROM run_events
WHERE run_id IS NOT NULL
  AND (event_type IN ('log.appended', 'tracking.set') OR event_type = 'status.set' AND status IS NOT NULL)
