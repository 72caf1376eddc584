SELECT id AS text_id, tokens AS token_ids, len(tokens)::INT AS n_tokens, unknown_tokens
FROM tokenized_strings
WHERE role = 'post'
