WITH RECURSIVE models AS (
    SELECT model_name, arg_max(model_id, run_id) AS parent_id
    FROM model_runs
    WHERE status = 'completed' AND task_type = 'finetune'
    GROUP BY model_name
),
descendants AS (
    SELECT model_name, parent_id AS base_id, 1 AS depth
    FROM models
    WHERE parent_id NOT IN (SELECT model_name FROM models)
    UNION ALL
    SELECT child.model_name, base_id, depth + 1
    FROM models AS child JOIN descendants ON child.parent_id = descendants.model_name
)
SELECT model_name, parent_id, base_id, depth, depth IS NULL AS in_loop
FROM models LEFT JOIN descendants USING (model_name)
