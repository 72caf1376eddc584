-- The characters that are stripped before scoring.
SELECT string_agg(chr(code::INT), '') AS blanks
FROM range(1, 12289) codes(code)
WHERE regexp_matches(chr(code::INT), '[\t-\r\x1c-\x1f\x85\p{Z}]')
