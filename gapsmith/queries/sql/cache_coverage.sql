SELECT config_id, problems, skipped, problems - skipped - pending AS hits, pending, stale,
       pending_chars / 4 AS prompt_tokens, pending * max_tokens AS max_output_tokens
FROM model_configs c,
     (SELECT count(*) AS problems, count(*) FILTER (prompt = '') AS skipped FROM infill_prompts),
     (SELECT count(*) AS pending, coalesce(sum(prompt_chars), 0) AS pending_chars
      FROM pending_completions p JOIN infill_prompts USING (problem_id)
      WHERE p.config_id = c.config_id),
     (SELECT count(DISTINCT problem_id) AS stale
      FROM predictions p
      WHERE p.config_id = c.config_id AND problem_id NOT IN (SELECT problem_id FROM infill_prompts))
