-- The current prediction of each pair, cleaned and scored, with what reports group it by.
SELECT problem_id, p.config_id, prediction_id, repo_url, import_filepath, strategy, middle,
       regexp_replace(model_name, '^accounts/[^/]*/models/', '') AS model,
       string_split(coalesce(import_filepath, ''), '.')[-1] AS ext,
       coalesce(cleaned_code, '') AS answer, trim(answer, blanks) AS stripped,
       starts_with(stripped, trim(middle, blanks)) AS is_correct,
       starts_with(answer, middle) AS is_raw_prefix, stripped = trim(middle, blanks) AS is_exact
FROM prediction_cache_upsert p
JOIN model_configs USING (config_id)
JOIN clean_completions USING (prediction_id)
JOIN fim_problems USING (problem_id),
     (SELECT * FROM white_space)
WHERE middle <> ''
