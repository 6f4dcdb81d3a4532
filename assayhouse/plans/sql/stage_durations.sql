SELECT status AS stage, count(*) AS n_stays, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM ({{parts/stays}})
WHERE ended_at IS NOT NULL AND status IN ('pending', 'training', 'evaluating', 'security_scanning')
GROUP BY status
