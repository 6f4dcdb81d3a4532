coalesce(status IN ('training', 'evaluating', 'security_scanning')
         AND updated_at < {{parts/now}} - INTERVAL 300 SECONDS, false)
