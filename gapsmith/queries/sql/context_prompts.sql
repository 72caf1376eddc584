SELECT problem_id, items_used, prompt
FROM budgeted_prompts
WHERE budget = 50000
