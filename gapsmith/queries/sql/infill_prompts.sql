SELECT problem_id, if(length(whole) < 200000, whole, '') AS prompt, length(prompt)::INT AS prompt_chars
FROM (SELECT problem_id,
             concat('<repo_name>', repo_url, chr(10), chr(10), '#', import_filepath, chr(10),
                    '<｜fim▁begin｜>', right(prefix, 120000), '<｜fim▁hole｜>', left(suffix, 80000),
                    '<｜fim▁end｜>') AS whole
      FROM eval_problems_load)
