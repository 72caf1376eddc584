SELECT problem_id, row_number() OVER (ORDER BY problem_id) - 1 AS problem_index,
       'problem_' || problem_index || '.json' AS problem_name
FROM eval_problems_load
