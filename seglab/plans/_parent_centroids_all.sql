-- Parent centroids over every labelled parent row.
WITH s AS ({{_parent_rows}}),
g AS (
  SELECT cluster AS cluster_label, count(*) AS rows,
         avg(CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END) AS recent_purchase_in_months,
         avg(CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END) AS total_purchase_count,
         avg(CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END) AS total_purchase_amount,
         avg(CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END) AS purchase_freque_last_6_months,
         avg(CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END) AS purchase_cost_last_6_months,
         avg(CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END) AS total_series_count,
         avg(CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END) AS remain_point,
         avg(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age
  FROM s WHERE cluster IS NOT NULL GROUP BY cluster
)
SELECT (row_number() OVER (ORDER BY cluster_label) - 1)::INT AS cluster, cluster_label::INT AS cluster_label, rows::BIGINT AS rows,
       recent_purchase_in_months, total_purchase_count, total_purchase_amount, purchase_freque_last_6_months, purchase_cost_last_6_months, total_series_count, remain_point, age
FROM g WHERE recent_purchase_in_months IS NOT NULL AND total_purchase_count IS NOT NULL AND total_purchase_amount IS NOT NULL AND purchase_freque_last_6_months IS NOT NULL AND purchase_cost_last_6_months IS NOT NULL AND total_series_count IS NOT NULL AND remain_point IS NOT NULL AND age IS NOT NULL
