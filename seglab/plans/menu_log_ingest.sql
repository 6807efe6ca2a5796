-- Valid visits, one per log number, with the visit time typed.
SELECT DISTINCT ON (log_id) log_id, user_seq, menu_code, menu_params,
       try_strptime(visited_at, '%Y-%m-%d %H:%M:%S') AS visited_at, loaded_at
FROM menu_log
WHERE user_seq IS NOT NULL AND menu_code IS NOT NULL AND menu_code <> ''
  AND regexp_full_match(visited_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(visited_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
