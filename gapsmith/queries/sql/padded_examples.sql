-- Labelled texts and infill problems as prompt p and target l, padded and cut to 256 entries.
SELECT *, greatest(256 - len(p) - len(l), 0) AS padding,
       (repeat([2::BIGINT], padding) || p || l)[:256] AS input_ids,
       (repeat([0], padding) || repeat([1], len(p) + len(l)))[:256] AS attention_mask,
       (repeat([-100::BIGINT], padding + len(p)) || l)[:256] AS labels
FROM (SELECT a.role, a.id, [1] || a.tokens AS p, b.tokens || [2] AS l
      FROM tokenized_strings a
      LEFT JOIN labelled_texts ON a.role = 'prompt' AND text_id = a.id
      JOIN tokenized_strings b
        ON b.role = CASE a.role WHEN 'prompt' THEN 'label' WHEN 'infill' THEN 'truth' END
       AND b.id = if(a.role = 'prompt', label_id, a.id))
