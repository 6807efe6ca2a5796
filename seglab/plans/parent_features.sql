-- Complete parent feature rows for as_of 2024-08-12.
WITH rfm AS ({{purchase_rfm}}),
pts AS ({{latest_points}}),
age AS ({{parent_age}}),
act AS ({{app_activity}})
SELECT rfm.parent_id, recent_purchase_in_months, total_purchase_count, total_purchase_amount,
       purchase_freque_last_6_months, purchase_cost_last_6_months, total_series_count,
       remain_point, age, months_since_last_visit, lounge_home_visit_count, search_count_total,
       mtrl_search_count, ai_reading_coaching_total
FROM rfm JOIN pts ON rfm.parent_id = pts.parent_id
         JOIN age ON rfm.parent_id = age.parent_id
         JOIN act ON rfm.parent_id = act.parent_id
WHERE recent_purchase_in_months IS NOT NULL AND total_purchase_count IS NOT NULL AND total_purchase_amount IS NOT NULL
  AND purchase_freque_last_6_months IS NOT NULL AND purchase_cost_last_6_months IS NOT NULL AND total_series_count IS NOT NULL
  AND remain_point IS NOT NULL AND age IS NOT NULL AND months_since_last_visit IS NOT NULL
  AND lounge_home_visit_count IS NOT NULL AND search_count_total IS NOT NULL AND mtrl_search_count IS NOT NULL
  AND ai_reading_coaching_total IS NOT NULL
