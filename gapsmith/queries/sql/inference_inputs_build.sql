SELECT text_id, (repeat([2::BIGINT], greatest(255 - len(tokens), 0)) || [1] || tokens)[:256] AS input_ids,
       list_transform(range(256), lambda i: (i >= 255 - len(tokens))::INT) AS attention_mask,
       len(tokens) > 255 AS truncated
FROM tokenized_strings
JOIN labelled_texts ON role = 'prompt' AND text_id = id
WHERE split_name = 'test'
