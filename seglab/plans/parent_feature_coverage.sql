-- Parents per feature source and how many survive the merge, for as_of 2024-08-12.
WITH rfm AS ({{purchase_rfm}}),
pts AS ({{latest_points}}),
age AS ({{parent_age}}),
act AS ({{app_activity}}),
feat AS ({{parent_features}})
SELECT 'purchase_rfm' AS stage, count(*)::BIGINT AS parents,
       count(*) FILTER (WHERE recent_purchase_in_months IS NULL OR total_purchase_count IS NULL OR total_purchase_amount IS NULL
                        OR purchase_freque_last_6_months IS NULL OR purchase_cost_last_6_months IS NULL OR total_series_count IS NULL)::BIGINT AS with_nulls
FROM rfm WHERE parent_id IS NOT NULL
UNION ALL SELECT 'latest_points', count(*), count(*) FILTER (WHERE remain_point IS NULL) FROM pts WHERE parent_id IS NOT NULL
UNION ALL SELECT 'parent_age', count(*), count(*) FILTER (WHERE age IS NULL) FROM age WHERE parent_id IS NOT NULL
UNION ALL SELECT 'app_activity', count(*),
       count(*) FILTER (WHERE months_since_last_visit IS NULL OR lounge_home_visit_count IS NULL OR search_count_total IS NULL
                        OR mtrl_search_count IS NULL OR ai_reading_coaching_total IS NULL) FROM act WHERE parent_id IS NOT NULL
UNION ALL SELECT 'all_four', count(*), 0 FROM rfm JOIN pts USING (parent_id) JOIN age USING (parent_id) JOIN act USING (parent_id)
UNION ALL SELECT 'complete', count(*), 0 FROM feat
