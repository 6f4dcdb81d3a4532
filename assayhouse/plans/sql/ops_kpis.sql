WITH runs AS (
    SELECT *, finite['ml_score'] AS score,
           created_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND created_at < {{parts/now}} AS is_recent,
           unnest(['experiment', 'all']) AS scope, unnest([experiment_name, '*']) AS group_name
    FROM ({{parts/run_metrics}})
)
SELECT scope, group_name AS experiment_name, count(*) AS n_runs,
       count(*) FILTER (status IS NULL OR status NOT IN ('completed', 'failed')) AS n_active,
       count(*) FILTER (status = 'completed') AS n_completed, count(*) FILTER (status = 'failed') AS n_failed,
       n_completed / nullif(n_completed + n_failed, 0) AS success_rate, avg(score) AS mean_score,
       count(score) FILTER (is_recent) AS n_scored_30d, avg(score) FILTER (is_recent) AS mean_score_30d
FROM runs
GROUP BY scope, group_name
