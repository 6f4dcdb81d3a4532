WITH logs AS (
    SELECT run_id, count(*) AS n_messages, string_agg(message || chr(10), '' ORDER BY event_ts, event_id) AS text
    FROM (SELECT DISTINCT * FROM run_events WHERE event_type = 'log.appended')
    WHERE run_id IS NOT NULL AND message IS NOT NULL
    GROUP BY run_id
)
SELECT run_id, n_messages, length(text) AS n_chars, right(text, 2000) AS tail_2000, right(text, 3000) AS tail_3000
FROM logs
