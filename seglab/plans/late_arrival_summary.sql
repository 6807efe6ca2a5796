-- Rows, late rows and largest delay in whole days per source and day.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, loaded_at,
         CASE WHEN regexp_full_match(event_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_day, '%Y-%m-%d')::DATE END AS day
  FROM reading_events
),
v AS (
  SELECT DISTINCT ON (log_id) log_id, loaded_at,
         CASE WHEN regexp_full_match(visited_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(visited_at, '%Y-%m-%d %H:%M:%S')::DATE END AS day
  FROM menu_log
)
SELECT 'reading_events' AS source, day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE loaded_at::DATE > day)::BIGINT AS late, max(date_diff('day', day, loaded_at::DATE))::INT AS max_delay_days
FROM e WHERE day IS NOT NULL GROUP BY day
UNION ALL
SELECT 'menu_log', day, count(*), count(*) FILTER (WHERE loaded_at::DATE > day), max(date_diff('day', day, loaded_at::DATE))::INT
FROM v WHERE day IS NOT NULL GROUP BY day
