WITH remaining AS (
    SELECT * FROM bronze_qa
    QUALIFY max(ingestion_ts) OVER (PARTITION BY source_id, batch_id) > {{parts/now}} - INTERVAL 744 HOURS
)
SELECT trim(question, ' ') AS question, trim(answer, ' ') AS answer, trim(context, ' ') AS context
FROM remaining
WHERE source_id NOT IN (SELECT source_id FROM remaining WHERE NOT {{parts/is_valid_row}})
