-- Per feature, the labelled values against the current ones for as_of 2024-08-12: counts, means and the greatest gap between their cumulative shares.
WITH v AS (
  SELECT 'parents' AS population, feature, value, 1 AS l, 0 AS c
  FROM (UNPIVOT (SELECT COLUMNS('^(recent_purchase_in_months|total_purchase_count|total_purchase_amount|purchase_freque_last_6_months|purchase_cost_last_6_months|total_series_count|remain_point|age|months_since_last_visit|lounge_home_visit_count|search_count_total|mtrl_search_count|ai_reading_coaching_total)$')::DOUBLE FROM (SELECT * FROM labelled_profiles WHERE source_file LIKE 'parents\_%.csv' ESCAPE '\' AND cluster IS NOT NULL)) ON COLUMNS(*) INTO NAME feature VALUE value)
  UNION ALL
  SELECT 'parents' AS population, feature, value, 0 AS l, 1 AS c
  FROM (UNPIVOT (SELECT COLUMNS('^(recent_purchase_in_months|total_purchase_count|total_purchase_amount|purchase_freque_last_6_months|purchase_cost_last_6_months|total_series_count|remain_point|age|months_since_last_visit|lounge_home_visit_count|search_count_total|mtrl_search_count|ai_reading_coaching_total)$')::DOUBLE FROM ({{parent_features}})) ON COLUMNS(*) INTO NAME feature VALUE value)
  UNION ALL
  SELECT 'children' AS population, feature, value, 1 AS l, 0 AS c
  FROM (UNPIVOT (SELECT COLUMNS('^(age|ct_click|ct_completed|video_count|ebook_count|lang|social_history|encyclopedia|math_science|culture_art)$')::DOUBLE FROM (SELECT * FROM labelled_profiles WHERE source_file LIKE 'child\_%.csv' ESCAPE '\' AND cluster IS NOT NULL)) ON COLUMNS(*) INTO NAME feature VALUE value)
  UNION ALL
  SELECT 'children' AS population, feature, value, 0 AS l, 1 AS c
  FROM (UNPIVOT (SELECT COLUMNS('^(age|ct_click|ct_completed|video_count|ebook_count|lang|social_history|encyclopedia|math_science|culture_art)$')::DOUBLE FROM (SELECT * FROM ({{reading_profile}}) WHERE child_id IS NOT NULL)) ON COLUMNS(*) INTO NAME feature VALUE value)
), n AS (
  SELECT population, feature, value, sum(l) AS l, sum(c) AS c FROM v WHERE NOT isnan(value) GROUP BY ALL
), shares AS (
  SELECT *, sum(l) OVER up_to / sum(l) OVER every AS l_share, sum(c) OVER up_to / sum(c) OVER every AS c_share
  FROM n WINDOW every AS (PARTITION BY population, feature), up_to AS (PARTITION BY population, feature ORDER BY value)
)
SELECT population, feature, sum(l)::BIGINT AS labelled, sum(c)::BIGINT AS "current", sum(l * value) / sum(l) AS labelled_mean,
       sum(c * value) / sum(c) AS current_mean, max(abs(l_share - c_share)) AS gap
FROM shares GROUP BY population, feature
