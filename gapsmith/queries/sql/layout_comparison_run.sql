SELECT problem_id, config_id, layout_name, origin, length(prompt)::INT AS prompt_chars, answer AS predicted_code,
       origin <> 'skipped' AND starts_with(trim(answer, blanks), trim(ground_truth, blanks))
           AS is_correct
FROM (SELECT problem_id, config_id, layout_name, prompt, ground_truth,
             CASE WHEN prompt = '' THEN 'skipped' WHEN reusable AND layout_name = template_name THEN 'cache'
                  ELSE 'completer' END AS origin,
             if(origin = 'cache', predicted_code, left(prompt, max_tokens)) AS raw,
             if(raw LIKE '```%', trim(regexp_replace(raw, '^[^\n]*\n?', ''), '`'), raw) AS unfenced,
             if(model_name = 'gpt-4o', regexp_replace(unfenced, '^\n', ''), raw) AS answer
      FROM (SELECT problem_id, 'infill_markers' AS layout_name, prompt FROM infill_prompts
            UNION ALL
            SELECT problem_id, 'retrieved_context', prompt FROM context_prompts)
      JOIN eval_problems_load USING (problem_id)
      JOIN model_configs ON layout_name IN (template_name, 'retrieved_context')
      LEFT JOIN prediction_cache_upsert USING (problem_id, config_id)),
     (SELECT * FROM white_space)
