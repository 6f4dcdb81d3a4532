-- The outcome of every non-null pin in a relation refs(run_id, role, pin).
WITH cleaned AS (
    SELECT run_id, role,
           list_transform(
               [coalesce(nullif(pin.catalog, ''), 'nessie'), pin.namespace, pin."table",
                coalesce(nullif(pin.reference, ''), 'main'), pin.snapshot_id],
               lambda part: regexp_replace(coalesce(part, ''), {{parts/outer_white_space}}, '', 'g')) AS parts,
           parts[1] AS wanted_catalog, parts[2] || '.' || parts[3] AS wanted_table,
           parts[4] AS wanted_branch, parts[5] AS wanted_snapshot
    FROM refs
    WHERE pin IS NOT NULL
),
current_manifests AS (
    SELECT * REPLACE (
        regexp_replace(coalesce(nullif(catalog_name, ''), 'nessie'), {{parts/outer_white_space}}, '', 'g')
            AS catalog_name,
        regexp_replace(coalesce(nullif(ref_name, ''), 'main'), {{parts/outer_white_space}}, '', 'g')
            AS ref_name)
    FROM snapshot_manifests
    QUALIFY manifest_id = max(manifest_id) OVER (PARTITION BY replace(table_name, '.', '_'))
)
SELECT run_id, role, table_name, snapshot_id,
       coalesce(if(role = 'eval', nullif(evaluation_export_path, ''), NULL),
                nullif(training_export_path, ''), nullif(gold_path, '')) AS first_path,
       CASE WHEN '' IN (parts[2], parts[3], parts[5]) THEN 'incomplete'
            WHEN manifest_id IS NULL THEN 'no_manifest'
            WHEN catalog_name <> wanted_catalog THEN 'catalog_mismatch'
            WHEN table_name <> wanted_table THEN 'table_mismatch'
            WHEN ref_name <> wanted_branch THEN 'reference_mismatch'
            WHEN snapshot_id <> wanted_snapshot THEN 'snapshot_mismatch'
            WHEN first_path IS NULL THEN 'no_path' END AS error,
       if(error IS NULL, first_path, NULL) AS dataset_path
FROM cleaned LEFT JOIN current_manifests ON replace(table_name, '.', '_') = replace(wanted_table, '.', '_')
