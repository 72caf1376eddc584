SELECT repo_id,
       CASE WHEN len(visible) = 0 THEN 'no_repo' WHEN len(visible) > 1 THEN 'several_repos'
            WHEN url IS NULL THEN 'no_url' WHEN hash IS NULL THEN 'no_commit' ELSE 'ok' END AS status,
       len(visible)::INT AS visible_entries, if(len(visible) = 1, visible[1], NULL) AS repo_name,
       url AS repo_url, hash AS commit_hash
FROM (SELECT repo_id,
             list_filter(coalesce(checkout_entries, []), lambda e: e NOT LIKE '.%') AS visible,
             nullif(regexp_replace(repo_url, '[\r\n]+$', ''), '') AS url,
             nullif(regexp_replace(commit_hash, '[\r\n]+$', ''), '') AS hash
      FROM repos)
