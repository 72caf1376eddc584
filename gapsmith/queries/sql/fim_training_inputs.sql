SELECT id AS problem_id, input_ids, attention_mask, labels, len(p) + len(l) > 256 AS truncated
FROM padded_examples
WHERE role = 'infill'
