SELECT dataset_id, dataset_name, dataset_type, file_path, row_count,
       row_number() OVER (ORDER BY dataset_name) AS list_pos,
       row_number() OVER (PARTITION BY dataset_type ORDER BY dataset_name) AS type_pos
FROM dataset_registry
