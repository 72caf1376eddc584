SELECT saved_at::DATE AS saved_day, config_id, count(*) AS attempts,
       count(*) - count(predicted_code) AS unreadable,
       count(*) FILTER (predicted_code = '') AS empty_answers,
       coalesce(sum(length(predicted_code)), 0)::BIGINT AS output_chars
FROM (SELECT DISTINCT * FROM predictions)
GROUP BY 1, 2
