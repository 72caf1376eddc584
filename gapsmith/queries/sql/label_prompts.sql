SELECT text_id, split_name, 'Tweet text : ' || post_text || ' Label : ' AS prompt,
       replace(class_name, '_', ' ') AS text_label
FROM labelled_texts
LEFT JOIN label_classes USING (label_id)
