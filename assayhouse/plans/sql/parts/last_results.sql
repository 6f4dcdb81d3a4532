-- The last stored value of each run and metric: raw, made finite, and as shown.
SELECT run_id, metric_name, arg_max(metric_value, result_id) AS raw,
       if(isfinite(raw), raw, 0) AS finite, round(finite + 1e-9, 4) AS shown
FROM run_results
GROUP BY run_id, metric_name
