SELECT problem_id, config_id,
       CASE WHEN prediction_id IS NULL THEN 'never_saved'
            WHEN predicted_code IS NULL THEN 'unreadable' ELSE 'empty' END AS reason,
       coalesce(attempts, 0) AS attempts
FROM (SELECT problem_id, config_id FROM infill_prompts, model_configs WHERE prompt <> '')
LEFT JOIN prediction_cache_upsert USING (problem_id, config_id)
WHERE reusable IS NOT TRUE
