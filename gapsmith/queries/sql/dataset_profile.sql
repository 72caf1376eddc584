SELECT strategy, string_split(coalesce(import_filepath, ''), '.')[-1] AS ext, count(*) AS problems,
       count(*) / (SELECT count(*) FROM eval_problems_load) AS share,
       count(DISTINCT repo_url) AS repos, avg(length(ground_truth)) AS mean_truth_chars,
       max(length(ground_truth))::INT AS max_truth_chars, avg(length(prefix)) AS mean_prefix_chars,
       avg(length(suffix)) AS mean_suffix_chars,
       count(*) FILTER (contains(ground_truth, chr(10))) AS multi_line
FROM eval_problems_load
GROUP BY 1, 2
