SELECT *, {{parts/quality_score}} AS ml_score
FROM (
    SELECT run_id, count(*) AS n_samples, {{parts/metric_means}} FROM ({{parts/zeroed_scores}}) GROUP BY run_id
)
