SELECT repo_id, import_filepath, ext, lang,
       coalesce(lang IN ('python', 'typescript', 'typescriptreact', 'javascript', 'javascriptreact',
                         'go', 'rust', 'ruby', 'swift', 'matlab', 'java', 'cpp', 'csharp', 'php',
                         'scala'), false) AS supported,
       CASE WHEN lang = 'typescriptreact' THEN 'tsx' WHEN lang = 'javascriptreact' THEN 'javascript'
            WHEN lang = 'cobol' OR (supported AND lang <> 'csharp') THEN lang END AS grammar
FROM (SELECT DISTINCT repo_id, import_filepath, string_split(import_filepath, '.')[-1] AS ext
      FROM identifier_tests
      WHERE is_valid AND import_filepath IS NOT NULL)
LEFT JOIN extension_language_map USING (ext)
