SELECT problem_id, strategy, middle_length, lower_bound::DOUBLE AS low, upper_bound::DOUBLE AS high,
       if(middle_length BETWEEN lower_bound AND upper_bound, middle_length, NULL) AS kept_length
FROM (SELECT problem_id, strategy, length(middle)::INT AS middle_length,
             (quantile_cont(length(middle), 0.05) OVER alike)::DECIMAL(18, 2) AS lower_bound,
             (quantile_cont(length(middle), 0.95) OVER alike)::DECIMAL(18, 2) AS upper_bound
      FROM fim_problems
      WHERE middle IS NOT NULL AND strategy IS NOT NULL
      WINDOW alike AS (PARTITION BY strategy))
