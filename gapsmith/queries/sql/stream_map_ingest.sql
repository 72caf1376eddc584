SELECT min(map_id) AS first_map_id, repo_id, import_filepath, import_name, test_filepath, test_name,
       min(mapped_at)::DATE AS first_day
FROM usable_mappings
GROUP BY ALL
