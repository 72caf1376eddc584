SELECT model, count(*) AS results, count(*) FILTER (is_correct) AS correct,
       sum(length(middle))::BIGINT AS truth_chars, sum(length(answer))::BIGINT AS predicted_chars
FROM scored_answers
GROUP BY model
