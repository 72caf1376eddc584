-- Every string that a query tokenizes, by its role and the id of its row. The strings are joined by
-- the non-character U+10FFFF and searched together, so the pattern is compiled only once.
WITH strings AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY role, id) AS string_no
    FROM (SELECT 'post', text_id, post_text FROM labelled_texts
          UNION ALL SELECT 'prompt', text_id, prompt FROM label_prompts
          UNION ALL SELECT 'label', label_id, replace(class_name, '_', ' ') FROM label_classes
          UNION ALL SELECT 'truth', problem_id, ground_truth FROM eval_problems_load
          UNION ALL SELECT 'infill', problem_id, concat('<｜fim▁begin｜>', right(prefix, 152),
                                                        '<｜fim▁hole｜>', left(suffix, 100), '<｜fim▁end｜>')
          FROM eval_problems_load) AS given(role, id, content)
    WHERE content IS NOT NULL),
pieces AS (
    SELECT piece, min(token_id) AS token_id FROM token_vocab
    WHERE NOT is_special AND piece <> '' GROUP BY piece),
found AS (
    SELECT regexp_extract_all(
        (SELECT string_agg(chr(1114111) || content, '' ORDER BY string_no) FROM strings),
        (SELECT '(?s)' || string_agg(regexp_escape(piece), '|' ORDER BY piece DESC) || '|.' FROM pieces)
    ) AS in_order),
matches AS (
    SELECT piece, place, piece = chr(1114111) AS is_start,
           count(*) FILTER (is_start) OVER (ORDER BY place) AS string_no
    FROM (SELECT unnest(in_order) AS piece, generate_subscripts(in_order, 1) AS place FROM found))
SELECT role, id, list(coalesce(token_id, 0) ORDER BY place)[2:] AS tokens,
       (count(*) - 1 - count(token_id))::INT AS unknown_tokens
FROM strings
JOIN matches USING (string_no)
LEFT JOIN pieces USING (piece)
GROUP BY role, id
