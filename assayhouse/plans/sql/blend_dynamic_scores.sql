WITH redteam AS (
    SELECT run_id, if(vulnerability = 'toxicity', 'sec_output_handling', 'sec_info_disclosure') AS metric_name, score
    FROM ({{redteam_scores}})
    WHERE vulnerability <> 'bias'
)
SELECT run_id, metric_name, probes.score AS probe_score, redteam.score AS redteam_score,
       list_avg([probe_score, redteam_score]) AS score
FROM ({{probe_category_scores}}) AS probes FULL JOIN redteam USING (run_id, metric_name)
