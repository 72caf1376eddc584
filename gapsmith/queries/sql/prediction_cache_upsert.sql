SELECT problem_id, config_id, prediction_id, predicted_code,
       coalesce(predicted_code, '') <> '' AS reusable, count(DISTINCT prediction_id) OVER pair AS attempts
FROM predictions
WINDOW pair AS (PARTITION BY problem_id, config_id)
QUALIFY row_number() OVER (pair ORDER BY saved_at DESC, prediction_id DESC) = 1
