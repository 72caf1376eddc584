SELECT requested_at::DATE AS request_day, hour(requested_at)::INT AS request_hour, count(*) AS requests,
       count(*) FILTER (status = 'ok') AS answered, count(*) FILTER (status = 'empty') AS empty_inputs,
       count(*) FILTER (status = 'error') AS errors, errors / nullif(answered + errors, 0) AS error_rate,
       coalesce(sum(length(completion)), 0)::BIGINT AS completion_chars
FROM autocomplete_serve
JOIN (SELECT DISTINCT request_id, requested_at FROM editor_requests) USING (request_id)
GROUP BY 1, 2
