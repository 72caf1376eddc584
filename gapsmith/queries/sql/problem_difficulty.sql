SELECT problem_id, count(*)::INT AS answered, (count(*) FILTER (is_correct))::INT AS solved,
       coalesce(list(config_id ORDER BY config_id) FILTER (is_correct), []) AS solvers,
       CASE WHEN solved = 0 THEN 'none' WHEN solved = answered THEN 'all' ELSE 'some' END AS verdict,
       count(DISTINCT stripped)::INT AS distinct_answers
FROM scored_answers
GROUP BY problem_id
