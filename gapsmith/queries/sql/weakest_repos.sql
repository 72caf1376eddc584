SELECT config_id,
       (row_number() OVER (PARTITION BY config_id ORDER BY accuracy, scored DESC, repo_url))::INT
           AS place,
       repo_url, scored, accuracy
FROM (SELECT config_id, repo_url, count(*) AS scored, count(*) FILTER (is_correct) / scored AS accuracy
      FROM scored_answers
      WHERE repo_url IS NOT NULL
      GROUP BY 1, 2)
WHERE scored >= 5
QUALIFY place <= 10
