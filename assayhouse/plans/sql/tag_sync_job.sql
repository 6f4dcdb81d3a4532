WITH existing AS (
    SELECT tag.entity_type, tag.entity_id, tag.tag_key, tag.tag_value AS old_value, event_id
    FROM run_events
    WHERE event_type = 'tag.set' AND (tag.entity_type || tag.entity_id || tag.tag_key) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tag.entity_type, tag.entity_id, tag.tag_key ORDER BY event_ts DESC, event_id DESC) = 1
),
tagged AS (
    SELECT * FROM model_runs JOIN ({{run_tags}}) USING (run_id)
    WHERE status IN ('completed', 'failed', 'training', 'evaluating')
),
entities AS (
    SELECT run_id, 'run' AS entity_type, tracker_run_id AS entity_id, lifecycle, domain, validation,
           if(validation IS NULL, NULL, '0.7') AS ml_score_threshold
    FROM tagged
    WHERE tracker_run_id <> ''
    UNION ALL
    SELECT run_id, 'model_version', registry_name || '/' || registry_version, lifecycle, domain, validation, NULL
    FROM tagged
    WHERE registry_name <> '' AND registry_version <> ''
),
wanted AS (
    SELECT entity_type, entity_id, tag_key, arg_min(value, run_id) AS new_value
    FROM entities UNPIVOT (value FOR tag_key IN (lifecycle, domain, validation, ml_score_threshold))
    GROUP BY ALL
)
SELECT entity_type, entity_id, tag_key, coalesce(new_value, old_value) AS tag_value,
       CASE WHEN event_id IS NULL THEN 'inserted'
            WHEN tag_value IS DISTINCT FROM old_value THEN 'updated'
            ELSE 'unchanged' END AS action
FROM existing FULL JOIN wanted USING (entity_type, entity_id, tag_key)
