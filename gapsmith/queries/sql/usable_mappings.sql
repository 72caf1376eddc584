-- The mapping rows that a dataset can be built from.
SELECT *
FROM identifier_tests
WHERE is_valid
  AND import_filepath IS NOT NULL AND import_name IS NOT NULL AND identifier_content IS NOT NULL
  AND identifier_header_content IS NOT NULL AND identifier_body_content IS NOT NULL
