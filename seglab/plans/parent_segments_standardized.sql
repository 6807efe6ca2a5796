-- Parent assignment in feature space standardized by the labelled parent sample.
WITH st AS (SELECT avg(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months_m, stddev_pop(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months_s, min(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) = max(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months_k,
         avg(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count_m, stddev_pop(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count_s, min(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) = max(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count_k,
         avg(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount_m, stddev_pop(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount_s, min(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) = max(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount_k,
         avg(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months_m, stddev_pop(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months_s, min(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) = max(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months_k,
         avg(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months_m, stddev_pop(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months_s, min(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) = max(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months_k,
         avg(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count_m, stddev_pop(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count_s, min(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) = max(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count_k,
         avg(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point_m, stddev_pop(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point_s, min(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) = max(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point_k,
         avg(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_m, stddev_pop(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_s, min(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) = max(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_k FROM ({{_parent_sample}})),
fr AS ({{parent_features}}),
cr AS ({{parent_centroids}}),
f AS (SELECT fr.parent_id, CASE WHEN CASE WHEN lower(fr.recent_purchase_in_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.recent_purchase_in_months::DOUBLE END IS NULL THEN NULL WHEN st.recent_purchase_in_months_k THEN 0.0 ELSE (fr.recent_purchase_in_months::DOUBLE - st.recent_purchase_in_months_m) / st.recent_purchase_in_months_s END AS recent_purchase_in_months,
         CASE WHEN CASE WHEN lower(fr.total_purchase_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.total_purchase_count::DOUBLE END IS NULL THEN NULL WHEN st.total_purchase_count_k THEN 0.0 ELSE (fr.total_purchase_count::DOUBLE - st.total_purchase_count_m) / st.total_purchase_count_s END AS total_purchase_count,
         CASE WHEN CASE WHEN lower(fr.total_purchase_amount::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.total_purchase_amount::DOUBLE END IS NULL THEN NULL WHEN st.total_purchase_amount_k THEN 0.0 ELSE (fr.total_purchase_amount::DOUBLE - st.total_purchase_amount_m) / st.total_purchase_amount_s END AS total_purchase_amount,
         CASE WHEN CASE WHEN lower(fr.purchase_freque_last_6_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.purchase_freque_last_6_months::DOUBLE END IS NULL THEN NULL WHEN st.purchase_freque_last_6_months_k THEN 0.0 ELSE (fr.purchase_freque_last_6_months::DOUBLE - st.purchase_freque_last_6_months_m) / st.purchase_freque_last_6_months_s END AS purchase_freque_last_6_months,
         CASE WHEN CASE WHEN lower(fr.purchase_cost_last_6_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.purchase_cost_last_6_months::DOUBLE END IS NULL THEN NULL WHEN st.purchase_cost_last_6_months_k THEN 0.0 ELSE (fr.purchase_cost_last_6_months::DOUBLE - st.purchase_cost_last_6_months_m) / st.purchase_cost_last_6_months_s END AS purchase_cost_last_6_months,
         CASE WHEN CASE WHEN lower(fr.total_series_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.total_series_count::DOUBLE END IS NULL THEN NULL WHEN st.total_series_count_k THEN 0.0 ELSE (fr.total_series_count::DOUBLE - st.total_series_count_m) / st.total_series_count_s END AS total_series_count,
         CASE WHEN CASE WHEN lower(fr.remain_point::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.remain_point::DOUBLE END IS NULL THEN NULL WHEN st.remain_point_k THEN 0.0 ELSE (fr.remain_point::DOUBLE - st.remain_point_m) / st.remain_point_s END AS remain_point,
         CASE WHEN CASE WHEN lower(fr.age::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.age::DOUBLE END IS NULL THEN NULL WHEN st.age_k THEN 0.0 ELSE (fr.age::DOUBLE - st.age_m) / st.age_s END AS age FROM fr, st),
c AS (SELECT cr.cluster, cr.cluster_label, CASE WHEN CASE WHEN lower(cr.recent_purchase_in_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.recent_purchase_in_months::DOUBLE END IS NULL THEN NULL WHEN st.recent_purchase_in_months_k THEN 0.0 ELSE (cr.recent_purchase_in_months::DOUBLE - st.recent_purchase_in_months_m) / st.recent_purchase_in_months_s END AS recent_purchase_in_months,
         CASE WHEN CASE WHEN lower(cr.total_purchase_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.total_purchase_count::DOUBLE END IS NULL THEN NULL WHEN st.total_purchase_count_k THEN 0.0 ELSE (cr.total_purchase_count::DOUBLE - st.total_purchase_count_m) / st.total_purchase_count_s END AS total_purchase_count,
         CASE WHEN CASE WHEN lower(cr.total_purchase_amount::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.total_purchase_amount::DOUBLE END IS NULL THEN NULL WHEN st.total_purchase_amount_k THEN 0.0 ELSE (cr.total_purchase_amount::DOUBLE - st.total_purchase_amount_m) / st.total_purchase_amount_s END AS total_purchase_amount,
         CASE WHEN CASE WHEN lower(cr.purchase_freque_last_6_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.purchase_freque_last_6_months::DOUBLE END IS NULL THEN NULL WHEN st.purchase_freque_last_6_months_k THEN 0.0 ELSE (cr.purchase_freque_last_6_months::DOUBLE - st.purchase_freque_last_6_months_m) / st.purchase_freque_last_6_months_s END AS purchase_freque_last_6_months,
         CASE WHEN CASE WHEN lower(cr.purchase_cost_last_6_months::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.purchase_cost_last_6_months::DOUBLE END IS NULL THEN NULL WHEN st.purchase_cost_last_6_months_k THEN 0.0 ELSE (cr.purchase_cost_last_6_months::DOUBLE - st.purchase_cost_last_6_months_m) / st.purchase_cost_last_6_months_s END AS purchase_cost_last_6_months,
         CASE WHEN CASE WHEN lower(cr.total_series_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.total_series_count::DOUBLE END IS NULL THEN NULL WHEN st.total_series_count_k THEN 0.0 ELSE (cr.total_series_count::DOUBLE - st.total_series_count_m) / st.total_series_count_s END AS total_series_count,
         CASE WHEN CASE WHEN lower(cr.remain_point::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.remain_point::DOUBLE END IS NULL THEN NULL WHEN st.remain_point_k THEN 0.0 ELSE (cr.remain_point::DOUBLE - st.remain_point_m) / st.remain_point_s END AS remain_point,
         CASE WHEN CASE WHEN lower(cr.age::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.age::DOUBLE END IS NULL THEN NULL WHEN st.age_k THEN 0.0 ELSE (cr.age::DOUBLE - st.age_m) / st.age_s END AS age FROM cr, st),
d AS (
  SELECT f.parent_id AS k, c.cluster, c.cluster_label, (f.recent_purchase_in_months::DOUBLE - c.recent_purchase_in_months) * (f.recent_purchase_in_months::DOUBLE - c.recent_purchase_in_months) + (f.total_purchase_count::DOUBLE - c.total_purchase_count) * (f.total_purchase_count::DOUBLE - c.total_purchase_count) + (f.total_purchase_amount::DOUBLE - c.total_purchase_amount) * (f.total_purchase_amount::DOUBLE - c.total_purchase_amount) + (f.purchase_freque_last_6_months::DOUBLE - c.purchase_freque_last_6_months) * (f.purchase_freque_last_6_months::DOUBLE - c.purchase_freque_last_6_months) + (f.purchase_cost_last_6_months::DOUBLE - c.purchase_cost_last_6_months) * (f.purchase_cost_last_6_months::DOUBLE - c.purchase_cost_last_6_months) + (f.total_series_count::DOUBLE - c.total_series_count) * (f.total_series_count::DOUBLE - c.total_series_count) + (f.remain_point::DOUBLE - c.remain_point) * (f.remain_point::DOUBLE - c.remain_point) + (f.age::DOUBLE - c.age) * (f.age::DOUBLE - c.age) AS d2
  FROM f CROSS JOIN c
),
best AS (
  SELECT k, cluster, cluster_label, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY d2, cluster) AS rn FROM d
  ) WHERE rn = 1
)
SELECT f.parent_id, b.cluster::INT AS cluster, b.cluster_label::INT AS cluster_label, b.distance
FROM f LEFT JOIN best b ON f.parent_id IS NOT DISTINCT FROM b.k
