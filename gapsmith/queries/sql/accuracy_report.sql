SELECT model, max(accuracy) FILTER (ext = 'js') AS js, max(accuracy) FILTER (ext = 'jsx') AS jsx,
       max(accuracy) FILTER (ext = 'ts') AS ts, max(accuracy) FILTER (ext = 'tsx') AS tsx,
       coalesce(list({'ext': ext, 'accuracy': accuracy} ORDER BY ext)
                FILTER (ext NOT IN ('js', 'jsx', 'ts', 'tsx')), []) AS other_extensions
FROM (SELECT model, ext, round_even(100 * count(*) FILTER (is_correct) / count(*), 0) / 100 AS accuracy
      FROM scored_answers
      WHERE import_filepath IS NOT NULL
      GROUP BY model, ext)
GROUP BY model
