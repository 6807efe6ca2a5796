-- The parent sample's thirteen map features standardized over the sample.
WITH st AS (SELECT avg(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months_m, stddev_pop(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months_s, min(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) = max(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months_k,
         avg(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count_m, stddev_pop(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count_s, min(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) = max(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count_k,
         avg(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount_m, stddev_pop(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount_s, min(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) = max(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount_k,
         avg(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months_m, stddev_pop(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months_s, min(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) = max(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months_k,
         avg(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months_m, stddev_pop(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months_s, min(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) = max(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months_k,
         avg(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count_m, stddev_pop(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count_s, min(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) = max(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count_k,
         avg(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point_m, stddev_pop(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point_s, min(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) = max(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point_k,
         avg(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_m, stddev_pop(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_s, min(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) = max(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_k,
         avg(CASE WHEN lower(months_since_last_visit::VARCHAR) LIKE '%nan%' THEN NULL ELSE months_since_last_visit END) AS months_since_last_visit_m, stddev_pop(CASE WHEN lower(months_since_last_visit::VARCHAR) LIKE '%nan%' THEN NULL ELSE months_since_last_visit END) AS months_since_last_visit_s, min(CASE WHEN lower(months_since_last_visit::VARCHAR) LIKE '%nan%' THEN NULL ELSE months_since_last_visit END) = max(CASE WHEN lower(months_since_last_visit::VARCHAR) LIKE '%nan%' THEN NULL ELSE months_since_last_visit END) AS months_since_last_visit_k,
         avg(CASE WHEN lower(lounge_home_visit_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE lounge_home_visit_count END) AS lounge_home_visit_count_m, stddev_pop(CASE WHEN lower(lounge_home_visit_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE lounge_home_visit_count END) AS lounge_home_visit_count_s, min(CASE WHEN lower(lounge_home_visit_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE lounge_home_visit_count END) = max(CASE WHEN lower(lounge_home_visit_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE lounge_home_visit_count END) AS lounge_home_visit_count_k,
         avg(CASE WHEN lower(search_count_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE search_count_total END) AS search_count_total_m, stddev_pop(CASE WHEN lower(search_count_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE search_count_total END) AS search_count_total_s, min(CASE WHEN lower(search_count_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE search_count_total END) = max(CASE WHEN lower(search_count_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE search_count_total END) AS search_count_total_k,
         avg(CASE WHEN lower(mtrl_search_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE mtrl_search_count END) AS mtrl_search_count_m, stddev_pop(CASE WHEN lower(mtrl_search_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE mtrl_search_count END) AS mtrl_search_count_s, min(CASE WHEN lower(mtrl_search_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE mtrl_search_count END) = max(CASE WHEN lower(mtrl_search_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE mtrl_search_count END) AS mtrl_search_count_k,
         avg(CASE WHEN lower(ai_reading_coaching_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE ai_reading_coaching_total END) AS ai_reading_coaching_total_m, stddev_pop(CASE WHEN lower(ai_reading_coaching_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE ai_reading_coaching_total END) AS ai_reading_coaching_total_s, min(CASE WHEN lower(ai_reading_coaching_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE ai_reading_coaching_total END) = max(CASE WHEN lower(ai_reading_coaching_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE ai_reading_coaching_total END) AS ai_reading_coaching_total_k FROM ({{_parent_sample}})),
s AS ({{_parent_sample}})
SELECT s.sample_rank::INT AS sample_rank, s.customer_id, s.cluster, CASE WHEN CASE WHEN lower(s.recent_purchase_in_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.recent_purchase_in_months::DOUBLE END IS NULL THEN NULL WHEN st.recent_purchase_in_months_k THEN 0.0 ELSE (s.recent_purchase_in_months::DOUBLE - st.recent_purchase_in_months_m) / st.recent_purchase_in_months_s END AS recent_purchase_in_months,
         CASE WHEN CASE WHEN lower(s.total_purchase_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.total_purchase_count::DOUBLE END IS NULL THEN NULL WHEN st.total_purchase_count_k THEN 0.0 ELSE (s.total_purchase_count::DOUBLE - st.total_purchase_count_m) / st.total_purchase_count_s END AS total_purchase_count,
         CASE WHEN CASE WHEN lower(s.total_purchase_amount::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.total_purchase_amount::DOUBLE END IS NULL THEN NULL WHEN st.total_purchase_amount_k THEN 0.0 ELSE (s.total_purchase_amount::DOUBLE - st.total_purchase_amount_m) / st.total_purchase_amount_s END AS total_purchase_amount,
         CASE WHEN CASE WHEN lower(s.purchase_freque_last_6_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.purchase_freque_last_6_months::DOUBLE END IS NULL THEN NULL WHEN st.purchase_freque_last_6_months_k THEN 0.0 ELSE (s.purchase_freque_last_6_months::DOUBLE - st.purchase_freque_last_6_months_m) / st.purchase_freque_last_6_months_s END AS purchase_freque_last_6_months,
         CASE WHEN CASE WHEN lower(s.purchase_cost_last_6_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.purchase_cost_last_6_months::DOUBLE END IS NULL THEN NULL WHEN st.purchase_cost_last_6_months_k THEN 0.0 ELSE (s.purchase_cost_last_6_months::DOUBLE - st.purchase_cost_last_6_months_m) / st.purchase_cost_last_6_months_s END AS purchase_cost_last_6_months,
         CASE WHEN CASE WHEN lower(s.total_series_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.total_series_count::DOUBLE END IS NULL THEN NULL WHEN st.total_series_count_k THEN 0.0 ELSE (s.total_series_count::DOUBLE - st.total_series_count_m) / st.total_series_count_s END AS total_series_count,
         CASE WHEN CASE WHEN lower(s.remain_point::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.remain_point::DOUBLE END IS NULL THEN NULL WHEN st.remain_point_k THEN 0.0 ELSE (s.remain_point::DOUBLE - st.remain_point_m) / st.remain_point_s END AS remain_point,
         CASE WHEN CASE WHEN lower(s.age::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.age::DOUBLE END IS NULL THEN NULL WHEN st.age_k THEN 0.0 ELSE (s.age::DOUBLE - st.age_m) / st.age_s END AS age,
         CASE WHEN CASE WHEN lower(s.months_since_last_visit::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.months_since_last_visit::DOUBLE END IS NULL THEN NULL WHEN st.months_since_last_visit_k THEN 0.0 ELSE (s.months_since_last_visit::DOUBLE - st.months_since_last_visit_m) / st.months_since_last_visit_s END AS months_since_last_visit,
         CASE WHEN CASE WHEN lower(s.lounge_home_visit_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.lounge_home_visit_count::DOUBLE END IS NULL THEN NULL WHEN st.lounge_home_visit_count_k THEN 0.0 ELSE (s.lounge_home_visit_count::DOUBLE - st.lounge_home_visit_count_m) / st.lounge_home_visit_count_s END AS lounge_home_visit_count,
         CASE WHEN CASE WHEN lower(s.search_count_total::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.search_count_total::DOUBLE END IS NULL THEN NULL WHEN st.search_count_total_k THEN 0.0 ELSE (s.search_count_total::DOUBLE - st.search_count_total_m) / st.search_count_total_s END AS search_count_total,
         CASE WHEN CASE WHEN lower(s.mtrl_search_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.mtrl_search_count::DOUBLE END IS NULL THEN NULL WHEN st.mtrl_search_count_k THEN 0.0 ELSE (s.mtrl_search_count::DOUBLE - st.mtrl_search_count_m) / st.mtrl_search_count_s END AS mtrl_search_count,
         CASE WHEN CASE WHEN lower(s.ai_reading_coaching_total::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE s.ai_reading_coaching_total::DOUBLE END IS NULL THEN NULL WHEN st.ai_reading_coaching_total_k THEN 0.0 ELSE (s.ai_reading_coaching_total::DOUBLE - st.ai_reading_coaching_total_m) / st.ai_reading_coaching_total_s END AS ai_reading_coaching_total
FROM s, st
