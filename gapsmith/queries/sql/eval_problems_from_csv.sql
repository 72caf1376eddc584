SELECT min(problem_id) AS problem_id, repo_url, commit_hash, import_filepath, import_name, prefix,
       middle AS ground_truth, suffix, strategy, count(*) AS copies
FROM (SELECT problem_id, nullif(COLUMNS(* EXCLUDE (problem_id, context_items)), '') FROM fim_problems)
WHERE prefix IS NOT NULL AND middle IS NOT NULL AND suffix IS NOT NULL AND strategy IS NOT NULL
GROUP BY ALL
