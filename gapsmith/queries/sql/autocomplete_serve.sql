SELECT DISTINCT request_id,
       CASE WHEN coalesce(user_input, '') = '' THEN 'empty'
            WHEN json_type(reply, '$.choices[0].text') = 'VARCHAR' THEN 'ok' ELSE 'error' END AS status,
       if(status = 'ok',
          regexp_replace(json_extract_string(reply, '$.choices[0].text'),
                         '(?s)(\n\n|\n\r\n|<BLANKLINE>|<\|eos_token\|>).*', ''),
          NULL) AS completion,
       user_input || completion AS shown_text
FROM (SELECT *, if(json_valid(response_json), response_json, NULL) AS reply FROM editor_requests)
