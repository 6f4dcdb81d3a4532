SELECT run_id, model_name, shown['train_loss'] AS train_loss, shown['perplexity'] AS perplexity,
       shown['train_runtime'] AS train_runtime, shown['train_samples_per_second'] AS train_samples_per_second
FROM ({{parts/run_metrics}})
WHERE status = 'completed' AND task_type <> 'security_eval'
