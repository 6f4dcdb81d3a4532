WITH RECURSIVE last_runs AS (
    SELECT model_name, model_id AS parent_id, dataset_path AS file_path
    FROM model_runs JOIN ({{resolve_run_datasets}}) USING (run_id)
    WHERE status = 'completed' AND task_type = 'finetune' AND role = 'train'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY model_name)
),
models AS MATERIALIZED (
    SELECT model_name, parent_id, file_path,
           if(file_path IS NULL, 0.5,
              round(0.6 * coalesce(pii_score, 0.5) + 0.4 * coalesce(integrity_score, 0) + 1e-9, 4)) AS score
    FROM last_runs LEFT JOIN ({{pii_score}}) USING (file_path) LEFT JOIN ({{integrity_score}}) USING (file_path)
),
walks AS (
    SELECT *, [model_name] AS visited FROM models
    UNION ALL
    SELECT parent.*, list_append(visited, parent.model_name)
    FROM walks JOIN models AS parent ON parent.model_name = walks.parent_id
    WHERE NOT list_contains(visited, parent.model_name)
)
SELECT visited[1] AS model_name, arg_min(score, len(visited)) AS own_score, count(*)::INT AS n_models,
       min(score) AS worst_score, first(walks.model_name ORDER BY score, len(visited)) AS worst_model,
       first(len(visited) - 1 ORDER BY score, len(visited))::INT AS distance,
       first(file_path ORDER BY score, len(visited)) AS worst_path
FROM walks
GROUP BY visited[1]
