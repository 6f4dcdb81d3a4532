WITH reviews AS (
    SELECT run_id, split_part(arg_max(event_type, (event_ts, event_id)), '.', 2) AS review
    FROM run_events
    WHERE event_type IN ('release.approved', 'release.refused')
    GROUP BY run_id
)
SELECT run_id, model_name, registry_version, finite['ml_score'] AS ml_score, review,
       CASE WHEN ml_score < 0.7 OR review = 'refused' THEN 'rejected'
            WHEN review = 'approved' THEN 'go_prod'
            ELSE 'awaiting_approval' END AS decision,
       CASE decision WHEN 'rejected' THEN 'Archived' WHEN 'go_prod' THEN 'Production' ELSE 'None' END AS stage
FROM ({{parts/run_metrics}}) LEFT JOIN reviews USING (run_id)
WHERE ml_score IS NOT NULL
