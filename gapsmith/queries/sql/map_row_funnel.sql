SELECT repo_id, count(*) AS delivered, count(*) - count(DISTINCT map_id) AS repeats,
       count(DISTINCT map_id) FILTER (fate = 'invalid') AS invalid,
       count(DISTINCT map_id) FILTER (fate = 'incomplete') AS incomplete,
       count(DISTINCT map_id) FILTER (fate = 'unnamed') AS unnamed,
       count(DISTINCT map_id) FILTER (fate = 'usable') AS usable,
       (SELECT count(*) FROM identifier_bodies i WHERE i.repo_id = m.repo_id) AS identifiers,
       (SELECT count(*) FROM identifier_bodies i WHERE i.repo_id = m.repo_id AND body = '')
           AS empty_bodies
FROM (SELECT repo_id, map_id,
             CASE WHEN is_valid IS NOT TRUE THEN 'invalid'
                  WHEN identifier_content IS NULL OR identifier_header_content IS NULL
                       OR identifier_body_content IS NULL THEN 'incomplete'
                  WHEN import_filepath IS NULL OR import_name IS NULL THEN 'unnamed'
                  ELSE 'usable' END AS fate
      FROM identifier_tests) m
GROUP BY repo_id
