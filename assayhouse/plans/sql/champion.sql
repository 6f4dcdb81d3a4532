WITH entrants AS (
    SELECT *, unnest(['all', 'experiment']) AS scope,
           list_avg([shown['faithfulness'], shown['answer_relevancy'], shown['context_precision'],
                     shown['context_recall'], shown['ml_score']]) AS mean_score
    FROM ({{parts/run_metrics}})
    WHERE status = 'completed' AND task_type <> 'security_eval'
)
SELECT scope, experiment_name, run_id, model_name, mean_score, count(*) OVER contest AS n_runs
FROM entrants
WINDOW contest AS (PARTITION BY scope, if(scope = 'all', '', experiment_name))
QUALIFY n_runs >= 2 AND mean_score IS NOT NULL AND 1 = row_number() OVER (
    contest ORDER BY round(mean_score, 9) DESC NULLS LAST, created_at DESC NULLS LAST, run_id DESC)
