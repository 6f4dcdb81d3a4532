WITH roles AS (
    SELECT run_id, try_cast(config_snapshot AS JSON) AS request, unnest(['train', 'eval']) AS role,
           unnest([train_lakehouse_ref, eval_lakehouse_ref]) AS own_pin,
           unnest([train_dataset_id, eval_dataset_id]) AS own_id
    FROM model_runs
),
requested AS (
    SELECT *, json_extract(request, role || '_lakehouse_ref') AS raw_pin,
           json_extract(request, role || '_dataset_id') AS raw_id
    FROM roles
),
refs AS (
    SELECT run_id, role,
           list_transform(['catalog', 'namespace', 'table', 'reference', 'snapshot_id'],
                          lambda key: if(json_type(raw_pin, key) = 'VARCHAR', raw_pin ->> key, NULL)) AS given,
           coalesce(own_pin, if(json_type(raw_pin) = 'OBJECT',
                                {'catalog': given[1], 'namespace': given[2], 'table': given[3],
                                 'reference': given[4], 'snapshot_id': given[5]}, NULL)) AS pin,
           nullif(coalesce(own_id, if(json_type(raw_id) LIKE '%BIGINT', try_cast(raw_id AS BIGINT), NULL)), 0)
               AS dataset_id
    FROM requested
)
SELECT run_id, role,
       CASE WHEN pin IS NOT NULL THEN 'snapshot' WHEN dataset_id IS NOT NULL THEN 'registry' ELSE 'none' END
           AS origin,
       if(origin = 'snapshot', checked.dataset_path, file_path) AS dataset_path,
       CASE WHEN origin = 'snapshot' THEN checked.error
            WHEN origin = 'none' THEN 'no_dataset'
            WHEN file_path IS NULL THEN 'unknown_dataset' END AS error,
       file_path AS legacy_path
FROM refs
LEFT JOIN ({{parts/checked_refs}}) AS checked USING (run_id, role)
LEFT JOIN dataset_registry USING (dataset_id)
