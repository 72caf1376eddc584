SELECT config_id, strategy,
       CASE WHEN middle_length < low THEN 'short' WHEN middle_length > high THEN 'long'
            ELSE 'within' END AS band,
       count(*) AS scored, count(*) FILTER (is_correct) AS correct, correct / scored AS accuracy
FROM prediction_scores
JOIN middle_length_band USING (problem_id)
GROUP BY 1, 2, 3
