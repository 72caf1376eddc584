SELECT problem_id, config_id,
       concat_ws('/', 'ts', string_split(model_name, '/')[-1], template_name,
                 concat_ws('-', temperature, max_tokens, coalesce(top_p::VARCHAR, 'none'))) AS folder,
       'problem_' || problem_id || '.json' AS problem_name, predicted_code
FROM prediction_cache_upsert
JOIN model_configs USING (config_id)
