SELECT split_name, place // 8 AS batch_no, list(text_id ORDER BY text_id) AS text_ids, split_rows,
       (split_rows + 7) // 8 AS split_batches
FROM (SELECT split_name, text_id, count(*) OVER (PARTITION BY split_name) AS split_rows,
             row_number() OVER (PARTITION BY split_name ORDER BY text_id) - 1 AS place
      FROM labelled_texts
      WHERE post_text IS NOT NULL)
GROUP BY ALL
