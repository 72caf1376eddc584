SELECT record_id, run_id, epoch_no, step_no,
       coalesce(string_agg(piece, '' ORDER BY place), '') AS decoded_text,
       (count(*) - 1 - count(piece))::INT AS skipped_tokens
FROM (SELECT DISTINCT record_id, run_id, epoch_no, step_no, unnest(predicted_tokens || [NULL]) AS token_id,
             generate_subscripts(predicted_tokens || [NULL], 1) AS place
      FROM loss_steps
      WHERE phase = 'eval' AND predicted_tokens IS NOT NULL)
LEFT JOIN (SELECT * FROM token_vocab WHERE NOT is_special) USING (token_id)
GROUP BY 1, 2, 3, 4
