WITH held AS (SELECT source_id, batch_id, count(*) AS n FROM bronze_qa GROUP BY ALL),
offered AS (
    SELECT source_id, batch_id, count(*) FILTER (NOT is_blank) AS n FROM ({{parts/parsed_lines}}) GROUP BY ALL
)
SELECT source_id, batch_id, coalesce(held.n, 0) AS rows_before, coalesce(offered.n, 0) AS rows_offered,
       CASE WHEN rows_offered = 0 THEN 'untouched' WHEN rows_before > 0 THEN 'skipped' ELSE 'appended' END
           AS action,
       if(action = 'appended', rows_offered, rows_before) AS rows_after
FROM held FULL JOIN offered USING (source_id, batch_id)
