SELECT map_id, repo_id, nullif(COLUMNS('^(import|test|identifier|file)_'), '')
FROM identifier_tests
WHERE is_valid
