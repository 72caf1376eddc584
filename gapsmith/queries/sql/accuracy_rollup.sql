SELECT (3 - grouping(model) - grouping(ext) - grouping(strategy))::INT AS level, model, ext, strategy,
       count(*) AS scored, avg(is_correct::INT) AS accuracy,
       avg(is_raw_prefix::INT) AS raw_prefix_accuracy, avg(is_exact::INT) AS exact_accuracy
FROM (SELECT * REPLACE (coalesce(strategy, '') AS strategy) FROM scored_answers)
GROUP BY ROLLUP (model, ext, strategy)
HAVING count(*) > 0
