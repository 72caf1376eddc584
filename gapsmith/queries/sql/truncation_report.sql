SELECT split_name, label_id, count(*) AS examples, count(*) FILTER (len(p) + len(l) <= 256) AS intact,
       count(*) FILTER (len(p) + len(l) > 256 AND len(p) < 256) AS label_cut,
       count(*) FILTER (len(p) >= 256) AS label_lost, sum(padding)::BIGINT AS padding_tokens,
       max(len(l))::INT AS label_tokens,
       (SELECT max(len(tokens)) + 1 FROM tokenized_strings WHERE role = 'label')::INT
           AS longest_label_tokens
FROM padded_examples
JOIN labelled_texts ON role = 'prompt' AND text_id = id
GROUP BY 1, 2
