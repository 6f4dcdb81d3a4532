SELECT run_id, unnest(axes[2:]) AS metric_name, board, model_name, unnest(scores[2:]) AS score
FROM ({{metric_profiles}})
