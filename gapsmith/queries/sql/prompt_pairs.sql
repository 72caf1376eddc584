SELECT problem_id, context_part,
       concat('<｜fim▁begin｜>', kept_prefix, '<｜fim▁hole｜>', kept_suffix, '<｜fim▁end｜>') AS infill_part
FROM context_parts
JOIN prompt_budget_trim USING (problem_id)
QUALIFY k = max(k) OVER (PARTITION BY problem_id)
