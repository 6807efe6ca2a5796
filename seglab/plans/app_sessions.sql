-- Sessions of each parent: visits at most 30 minutes apart.
WITH v AS ({{_parent_visits}}),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY parent_id ORDER BY visited_at, log_id) AS session
  FROM (
    SELECT *, CASE WHEN visited_at <= lag(visited_at) OVER (PARTITION BY parent_id ORDER BY visited_at, log_id) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM v
  )
)
SELECT parent_id, min(visited_at) AS started, max(visited_at) AS ended, count(*) AS visits, count(DISTINCT menu_name) AS menus,
       first(menu_name ORDER BY visited_at, log_id) AS first_menu, last(menu_name ORDER BY visited_at, log_id) AS last_menu,
       count_if(product_view)::BIGINT AS product_views
FROM s GROUP BY parent_id, session
