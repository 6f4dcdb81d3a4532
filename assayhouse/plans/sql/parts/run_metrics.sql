-- Every run with maps from metric name to its finite value and to its shown value.
SELECT *
FROM model_runs LEFT JOIN (
    SELECT run_id, map_from_entries(list((metric_name, finite))) AS finite,
           map_from_entries(list((metric_name, shown))) AS shown
    FROM ({{parts/last_results}})
    GROUP BY run_id
) USING (run_id)
