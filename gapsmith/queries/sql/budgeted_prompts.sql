-- Per problem and budget, the longest candidate prompt that fits.
SELECT problem_id, budget, length(prefix) > prefix_limit AS prefix_cut,
       length(suffix) > suffix_limit AS suffix_cut,
       coalesce(max(k) FILTER (length(candidate) < 4 * budget), 0)::INT AS items_used,
       coalesce(arg_max(candidate, k) FILTER (length(candidate) < 4 * budget), '') AS prompt
FROM (SELECT *, 4 * (budget * if(has_context, 5, 6) // 10) AS prefix_limit,
             4 * (budget * if(has_context, 2, 4) // 10) AS suffix_limit,
             concat(context_part, '<｜fim▁begin｜>', right(prefix, prefix_limit), '<｜fim▁hole｜>',
                    left(suffix, suffix_limit), '<｜fim▁end｜>') AS candidate
      FROM context_parts, (VALUES (256), (1024), (4096), (16384), (50000)) budgets(budget))
GROUP BY 1, 2, 3, 4
