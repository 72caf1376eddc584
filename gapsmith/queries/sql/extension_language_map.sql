SELECT ext, arg_max(lang, entry_no) AS lang, count(DISTINCT entry_no)::INT AS claims
FROM (SELECT entry_no, lang, unnest(file_extensions) AS ext FROM language_bindings)
WHERE ext IS NOT NULL
GROUP BY ext
