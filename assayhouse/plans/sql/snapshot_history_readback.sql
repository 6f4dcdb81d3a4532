WITH moments AS (
    SELECT 'snapshot-' || replace(day, '-', '') || '000000' AS snapshot_id,
           (day || ' 00:00:00+00')::TIMESTAMPTZ AS materialized_at
    FROM unnest(['2025-02-15', '2025-03-01', '2025-03-15', '2025-04-01']) AS days(day)
),
passing_sources AS (
    SELECT snapshot_id, count(*) AS n_rows, sum({{parts/trimmed_length}}) AS n_chars
    FROM moments JOIN bronze_qa ON ingestion_ts < materialized_at
    GROUP BY snapshot_id, source_id
    HAVING bool_and({{parts/is_valid_row}})
)
SELECT snapshot_id, materialized_at,
       coalesce(sum(n_rows), 0)::BIGINT AS n_rows, coalesce(sum(n_chars), 0)::BIGINT AS n_chars
FROM moments LEFT JOIN passing_sources USING (snapshot_id)
GROUP BY ALL
