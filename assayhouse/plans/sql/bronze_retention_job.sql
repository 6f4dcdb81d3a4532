SELECT source_id, batch_id, count(*) AS n_rows, max(ingestion_ts) AS last_ingested,
       floor((epoch_us({{parts/now}}) - epoch_us(last_ingested)) / 86400e6)::BIGINT AS age_days,
       age_days > 30 AS expired, if(expired, 0, n_rows) AS rows_left
FROM bronze_qa
GROUP BY source_id, batch_id
