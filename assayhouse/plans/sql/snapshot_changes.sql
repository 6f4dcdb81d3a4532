WITH moments AS (
    SELECT snapshot_id, materialized_at, lag(snapshot_id) OVER (ORDER BY materialized_at) AS previous_snapshot_id
    FROM ({{snapshot_history_readback}})
),
examples AS (
    SELECT snapshot_id AS held_by, trim(question, ' ') AS q, trim(answer, ' ') AS a, trim(context, ' ') AS c
    FROM moments JOIN bronze_qa ON ingestion_ts < materialized_at
    QUALIFY bool_and({{parts/is_valid_row}}) OVER (PARTITION BY snapshot_id, source_id)
)
SELECT snapshot_id, previous_snapshot_id, q AS question, a AS answer, c AS context,
       count(*) FILTER (held_by = previous_snapshot_id) AS n_before,
       count(*) FILTER (held_by = snapshot_id) AS n_after,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM moments JOIN examples ON held_by IN (snapshot_id, previous_snapshot_id)
WHERE previous_snapshot_id IS NOT NULL
GROUP BY snapshot_id, previous_snapshot_id, q, a, c
HAVING n_before <> n_after
