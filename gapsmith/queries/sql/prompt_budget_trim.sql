SELECT problem_id, coalesce(len(context_items), 0) > 0 AS has_context,
       right(coalesce(prefix, ''), if(has_context, 100000, 120000)) AS kept_prefix,
       left(coalesce(suffix, ''), if(has_context, 40000, 80000)) AS kept_suffix,
       (length(coalesce(prefix, '')) - length(kept_prefix))::INT AS prefix_dropped,
       (length(coalesce(suffix, '')) - length(kept_suffix))::INT AS suffix_dropped
FROM fim_problems
