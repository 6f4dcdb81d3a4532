WITH listed AS (
    SELECT request_id, try_cast(body AS JSON) AS document, json_extract(document, '$.models[*]') AS models
    FROM run_requests
    WHERE request_kind = 'experiment'
),
entries AS (
    SELECT *
    FROM (
        SELECT request_id, document, unnest(models) AS entry, generate_subscripts(models, 1)::INT AS model_pos
        FROM listed
    )
    QUALIFY bool_and(coalesce(
        json_type(entry, '$.name') = 'VARCHAR' AND json_type(entry, '$.model_id') = 'VARCHAR'
        AND json_type(entry, '$.dataset.eval_path') = 'VARCHAR'
        AND (entry ->> 'task') IN ('finetune', 'eval_only'), false)) OVER (PARTITION BY request_id)
),
means AS (
    SELECT file_path, count(*) AS n_samples, {{parts/metric_means}}
    FROM eval_samples JOIN (
        PIVOT ({{parts/lexical_scores}})
        ON metric_name IN ('faithfulness', 'answer_relevancy', 'context_precision', 'context_recall')
        USING first(score)
    ) USING (sample_id)
    GROUP BY file_path
)
SELECT request_id, model_pos,
       if(json_type(document, 'experiment_name') = 'VARCHAR', document ->> 'experiment_name', 'default')
           AS experiment_name,
       entry ->> 'name' AS model_name, entry ->> 'task' AS task, coalesce(n_samples, 0) AS n_samples,
       if((entry -> '$.metric_flags.faithfulness') = 'false', NULL, faithfulness) AS faithfulness,
       if((entry -> '$.metric_flags.answer_relevancy') = 'false', NULL, answer_relevancy) AS answer_relevancy,
       if((entry -> '$.metric_flags.context_precision') = 'false', NULL, context_precision) AS context_precision,
       if((entry -> '$.metric_flags.context_recall') = 'false', NULL, context_recall) AS context_recall,
       coalesce(task = 'finetune' AND (entry -> 'register_model') = 'true', false) AS to_register
FROM entries LEFT JOIN means ON file_path = (entry ->> '$.dataset.eval_path')
