WITH entries AS (
    SELECT event_id, run_id, event_ts, generate_subscripts(metrics, 1)::INT AS entry_pos, unnest(metrics) AS entry
    FROM (SELECT DISTINCT * FROM run_events WHERE event_type = 'results.posted')
    SEMI JOIN model_runs USING (run_id)
)
SELECT 'stored' AS origin, result_id AS origin_id, 0 AS entry_pos, run_id, metric_name, metric_value, created_at
FROM run_results
UNION ALL
SELECT 'posted', event_id, entry_pos, run_id, entry.metric_name,
       if(isfinite(entry.metric_value), entry.metric_value, 0), event_ts
FROM entries
WHERE entry.metric_name IS NOT NULL
