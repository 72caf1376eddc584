SELECT config_id, ext, count(*) AS scored, count(*) FILTER (is_correct) AS correct,
       correct / scored AS accuracy
FROM scored_answers
GROUP BY 1, 2
