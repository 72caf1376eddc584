SELECT file_id, repo_id, ext, lang,
       CASE WHEN file_bytes IS NULL THEN 'missing' WHEN octet_length(file_bytes) = 0 THEN 'empty'
            WHEN content IS NULL THEN 'undecodable' ELSE 'ok' END AS status,
       octet_length(file_bytes) AS n_bytes, length(content) AS n_chars,
       len(string_split(content, chr(10))) AS n_lines
FROM (SELECT *, string_split(file_path, '.')[-1] AS ext,
             nullif(try(decode(file_bytes)), '') AS content
      FROM source_files)
LEFT JOIN extension_language_map USING (ext)
