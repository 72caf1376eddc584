SELECT prediction_id, config_id, coalesce(left(predicted_code, earliest - 1), predicted_code) AS kept_code,
       list_filter(found, lambda s: instr(predicted_code, s) = earliest)[1] AS stopped_by
FROM (SELECT DISTINCT prediction_id, config_id, predicted_code,
             list_filter(stop_sequences, lambda s: s <> '' AND contains(predicted_code, s)) AS found,
             list_min(list_transform(found, lambda s: instr(predicted_code, s))) AS earliest
      FROM predictions
      JOIN model_configs USING (config_id)
      WHERE predicted_code IS NOT NULL)
