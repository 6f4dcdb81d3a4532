SELECT field_name, if(field_name = 'ingestion_ts', 'timestamp', 'string') AS declared_type,
       declared_type AS actual_type, n_rows, n_rows - n_filled AS n_null,
       if(n_null > 0, 'has_nulls', 'ok') AS verdict
FROM (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE record_id)) FROM bronze_qa)
UNPIVOT (n_filled FOR field_name IN (question, answer, context, ingestion_ts, source_id, batch_id))
