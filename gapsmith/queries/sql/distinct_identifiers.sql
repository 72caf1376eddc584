SELECT identifier_id, repo_id, import_filepath, import_name,
       len(string_split(body, chr(10)))::INT AS body_lines, mappings,
       count(*) OVER (PARTITION BY repo_id, import_filepath, import_name) AS namesakes
FROM identifier_bodies
