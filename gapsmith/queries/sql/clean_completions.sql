SELECT DISTINCT prediction_id, config_id,
       CASE WHEN model_name <> 'gpt-4o' THEN predicted_code
            WHEN predicted_code LIKE '```%' THEN regexp_replace(
                trim(regexp_replace(predicted_code, '^[^\n]*\n?', ''), '`'), '^\n', '')
            ELSE regexp_replace(predicted_code, '^\n', '') END AS cleaned_code,
       coalesce(cleaned_code <> predicted_code, false) AS changed
FROM predictions
JOIN model_configs USING (config_id)
