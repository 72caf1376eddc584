SELECT repo_id, import_filepath, import_name, page_no::INTEGER AS page_no,
       ceil(test_count / 1000)::INTEGER AS page_count, test_count,
       tests[page_no * 1000 + 1 : (page_no + 1) * 1000] AS tests
FROM (SELECT *, unnest(range(ceil(test_count / 1000)::BIGINT)) AS page_no FROM tests_per_identifier)
