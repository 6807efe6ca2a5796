WITH v AS (
  SELECT DISTINCT ON (log_id) log_id, user_seq, menu_code, menu_params,
         CASE WHEN regexp_full_match(visited_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(visited_at, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM menu_log
)
SELECT v.log_id, v.user_seq, v.menu_params, v.ts, m.menu_name
FROM v JOIN menus m ON v.menu_code = m.menu_code
WHERE m.menu_name IS NOT NULL AND m.menu_name <> 'NULL'
  AND v.ts BETWEEN TIMESTAMP '2022-08-12 00:00:00' AND TIMESTAMP '2024-08-12 00:00:00'
