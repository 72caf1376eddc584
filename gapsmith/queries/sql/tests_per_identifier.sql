SELECT repo_id, import_filepath, import_name,
       list({'test_filepath': test_filepath, 'test_name': test_name}
            ORDER BY test_filepath NULLS FIRST, test_name NULLS FIRST) AS tests,
       count(*) AS test_count
FROM (SELECT DISTINCT repo_id, import_filepath, import_name, test_filepath, test_name
      FROM usable_mappings)
GROUP BY ALL
