SELECT problem_id, config_id, prediction_id, is_correct, is_raw_prefix, is_exact
FROM scored_answers
