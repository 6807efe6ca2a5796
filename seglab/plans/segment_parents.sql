-- Parent features for as_of 2024-08-12 with the nearest sampled parent centroid (raw values).
WITH f AS ({{parent_features}}),
c AS ({{parent_centroids}}),
d AS (
  SELECT f.parent_id AS k, c.cluster, c.cluster_label, (f.recent_purchase_in_months::DOUBLE - c.recent_purchase_in_months) * (f.recent_purchase_in_months::DOUBLE - c.recent_purchase_in_months) + (f.total_purchase_count::DOUBLE - c.total_purchase_count) * (f.total_purchase_count::DOUBLE - c.total_purchase_count) + (f.total_purchase_amount::DOUBLE - c.total_purchase_amount) * (f.total_purchase_amount::DOUBLE - c.total_purchase_amount) + (f.purchase_freque_last_6_months::DOUBLE - c.purchase_freque_last_6_months) * (f.purchase_freque_last_6_months::DOUBLE - c.purchase_freque_last_6_months) + (f.purchase_cost_last_6_months::DOUBLE - c.purchase_cost_last_6_months) * (f.purchase_cost_last_6_months::DOUBLE - c.purchase_cost_last_6_months) + (f.total_series_count::DOUBLE - c.total_series_count) * (f.total_series_count::DOUBLE - c.total_series_count) + (f.remain_point::DOUBLE - c.remain_point) * (f.remain_point::DOUBLE - c.remain_point) + (f.age::DOUBLE - c.age) * (f.age::DOUBLE - c.age) AS d2
  FROM f CROSS JOIN c
),
best AS (
  SELECT k, cluster, cluster_label, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY d2, cluster) AS rn FROM d
  ) WHERE rn = 1
)
SELECT r.parent_id, r.recent_purchase_in_months, r.total_purchase_count, r.total_purchase_amount, r.purchase_freque_last_6_months, r.purchase_cost_last_6_months, r.total_series_count, r.remain_point, r.age, r.months_since_last_visit, r.lounge_home_visit_count, r.search_count_total, r.mtrl_search_count, r.ai_reading_coaching_total, b.cluster::INT AS cluster, b.cluster_label::INT AS cluster_label, b.distance
FROM f AS r LEFT JOIN best b ON r.parent_id IS NOT DISTINCT FROM b.k
