WITH bronze AS (
    SELECT source_id, question, answer, context, false AS is_added FROM bronze_qa
    UNION ALL
    SELECT source_id, question, answer, context, true FROM ({{bronze_ingest_stream}})
)
SELECT source_id, count(*) AS bronze_rows, count(*) FILTER (is_added) AS added_rows,
       count(*) FILTER (NOT {{parts/is_valid_row}}) AS invalid_rows, invalid_rows = 0 AS passed,
       if(passed, bronze_rows, 0) AS gold_rows,
       if(passed, sum({{parts/trimmed_length}}), 0)::BIGINT AS gold_chars
FROM bronze
GROUP BY source_id
