SELECT budget, count(*) AS problems, count(*) FILTER (prefix_cut) AS prefixes_cut,
       count(*) FILTER (suffix_cut) AS suffixes_cut, count(*) FILTER (prompt = '') AS empty_prompts,
       sum(items_used)::BIGINT AS items_used, sum(length(prompt))::BIGINT AS prompt_chars
FROM budgeted_prompts
GROUP BY budget
