SELECT a.config_id AS config_a, b.config_id AS config_b, count(*) AS shared,
       count(*) FILTER (a.is_correct AND b.is_correct) AS both_correct,
       count(*) FILTER (a.is_correct AND NOT b.is_correct) AS only_a,
       count(*) FILTER (NOT a.is_correct AND b.is_correct) AS only_b,
       count(*) FILTER (NOT a.is_correct AND NOT b.is_correct) AS neither,
       (only_b - only_a) / shared AS accuracy_gain
FROM prediction_scores a
JOIN prediction_scores b ON a.problem_id = b.problem_id AND a.config_id < b.config_id
GROUP BY 1, 2
