SELECT file_path FROM dataset_lines UNION SELECT file_path FROM dataset_registry WHERE dataset_type = 'train'
