WITH last_reports AS (
    SELECT run_id, try_cast(message AS JSON) AS stats
    FROM run_events
    WHERE event_type = 'trainer.finished' AND run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, event_id DESC) = 1
),
numbers AS (
    SELECT run_id,
           list_transform(
               ['train_loss', 'train_runtime', 'train_samples_per_second', 'train_steps_per_second',
                'total_flos', 'global_step'],
               lambda key: if(json_type(stats, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                              try_cast(stats ->> key AS DOUBLE), 0)) AS value
    FROM last_reports
)
SELECT run_id, value[1] AS train_loss, if(train_loss > 0 AND train_loss < 100, exp(train_loss), 0) AS perplexity,
       value[2] AS train_runtime, value[3] AS train_samples_per_second, value[4] AS train_steps_per_second,
       value[5] AS total_flos, value[6] AS total_steps
FROM numbers
