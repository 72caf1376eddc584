-- Every loaded problem with its context part for each number k of leading items.
SELECT problem_id, p.prefix, p.suffix, k, coalesce(len(context_items), 0) > 0 AS has_context,
       concat('<repo_name>', p.repo_url, chr(10),
              array_to_string(list_transform(context_items[:k],
                  lambda i: concat('#', i.filename, chr(10), i.retrieved_chunk)), chr(10)),
              chr(10), '#', p.import_filepath, chr(10)) AS context_part
FROM eval_problems_load p
JOIN fim_problems USING (problem_id)
JOIN range(16) counts(k) ON k <= coalesce(len(context_items), 0)
