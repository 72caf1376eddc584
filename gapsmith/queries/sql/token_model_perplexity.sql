WITH pairs AS (
    SELECT split_name, text_id, unnest([1] || token_ids) AS a, unnest(token_ids || [2]) AS b
    FROM tokenize_texts JOIN labelled_texts USING (text_id))
SELECT split_name, count(DISTINCT text_id) AS texts, count(*) AS tokens, avg(-ln(chance)) AS mean_loss,
       exp(mean_loss) AS perplexity
FROM (SELECT *, (count(*) FILTER (split_name = 'train') OVER (PARTITION BY a, b) + 1)
                / (count(*) FILTER (split_name = 'train') OVER (PARTITION BY a)
                   + (SELECT count(*) FROM token_vocab)) AS chance
      FROM pairs)
GROUP BY split_name
