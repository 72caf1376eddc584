SELECT text_id, input_ids, attention_mask, labels
FROM padded_examples
JOIN labelled_texts ON role = 'prompt' AND text_id = id
WHERE split_name = 'train'
