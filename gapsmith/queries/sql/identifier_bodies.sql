-- The distinct identifiers with their bodies.
SELECT min(map_id) AS identifier_id, repo_id, import_filepath, import_name,
       identifier_body_content AS body, count(DISTINCT map_id) AS mappings
FROM usable_mappings
GROUP BY repo_id, import_filepath, import_name, identifier_content, identifier_header_content,
         identifier_body_content, coalesce(file_prefix_to_identifier, ''),
         coalesce(file_suffix_to_identifier, '')
