SELECT problem_id, config_id, model_name, origin, prompt_chars, answer AS predicted_code,
       origin <> 'skipped' AND starts_with(trim(answer, blanks), trim(ground_truth, blanks))
           AS is_correct
FROM (SELECT problem_id, config_id, model_name, prompt_chars, ground_truth,
             CASE WHEN prompt = '' THEN 'skipped' WHEN reusable THEN 'cache'
                  ELSE 'completer' END AS origin,
             if(origin = 'cache', predicted_code, right(prompt, max_tokens)) AS raw,
             if(raw LIKE '```%', trim(regexp_replace(raw, '^[^\n]*\n?', ''), '`'), raw) AS unfenced,
             if(model_name = 'gpt-4o', regexp_replace(unfenced, '^\n', ''), raw) AS answer
      FROM (SELECT * FROM infill_prompts JOIN eval_problems_load USING (problem_id), model_configs)
      LEFT JOIN prediction_cache_upsert USING (problem_id, config_id)),
     (SELECT * FROM white_space)
