SELECT * FROM judge_outputs QUALIFY judgement_id = max(judgement_id) OVER (PARTITION BY run_id, sample_id)
