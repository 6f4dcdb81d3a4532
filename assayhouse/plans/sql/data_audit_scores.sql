WITH audits AS (
    SELECT run_id,
           CASE WHEN security_config.training_data_audit IS FALSE THEN 'disabled'
                WHEN origin = 'snapshot' AND error IS NOT NULL THEN 'bad_ref'
                WHEN dataset_path IS NULL THEN 'no_dataset'
                ELSE 'audited' END AS outcome,
           if(outcome = 'audited', dataset_path, NULL) AS file_path
    FROM model_runs JOIN ({{resolve_run_datasets}}) USING (run_id)
    WHERE task_type = 'security_eval' AND role = 'train'
),
scored AS (
    SELECT run_id, outcome, file_path AS dataset_path,
           if(outcome = 'audited', coalesce(pii_score, 0.5), NULL) AS pii_score,
           if(outcome = 'audited', coalesce(integrity_score, 0), NULL) AS integrity_score
    FROM audits LEFT JOIN ({{pii_score}}) USING (file_path) LEFT JOIN ({{integrity_score}}) USING (file_path)
)
SELECT *,
       CASE outcome WHEN 'disabled' THEN 1 WHEN 'no_dataset' THEN 0.5
                    ELSE 0.6 * pii_score + 0.4 * integrity_score END AS sec_data_poisoning
FROM scored
