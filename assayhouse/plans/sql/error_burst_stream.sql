WITH members AS (
    SELECT event_id, floor(epoch_us(event_ts) / 60e6)::BIGINT - unnest(range(5)) AS first_minute
    FROM run_events
    WHERE event_type = 'api.error' AND http_status BETWEEN 500 AND 599
)
SELECT to_timestamp(first_minute * 60) AS window_start, window_start + INTERVAL 5 MINUTES AS window_end,
       count(DISTINCT event_id) AS n_errors, first_minute % 5 = 0 AS is_tumbling
FROM members
GROUP BY first_minute
HAVING n_errors > 5
