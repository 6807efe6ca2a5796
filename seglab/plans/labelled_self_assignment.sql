-- Agreement of each sampled labelled row's nearest centroid with its own label.
WITH a AS (

SELECT f.source_file, f.cluster AS own, c.cluster_label,
       row_number() OVER (PARTITION BY f.source_file, f.sample_rank ORDER BY (f.recent_purchase_in_months::DOUBLE - c.recent_purchase_in_months) * (f.recent_purchase_in_months::DOUBLE - c.recent_purchase_in_months) + (f.total_purchase_count::DOUBLE - c.total_purchase_count) * (f.total_purchase_count::DOUBLE - c.total_purchase_count) + (f.total_purchase_amount::DOUBLE - c.total_purchase_amount) * (f.total_purchase_amount::DOUBLE - c.total_purchase_amount) + (f.purchase_freque_last_6_months::DOUBLE - c.purchase_freque_last_6_months) * (f.purchase_freque_last_6_months::DOUBLE - c.purchase_freque_last_6_months) + (f.purchase_cost_last_6_months::DOUBLE - c.purchase_cost_last_6_months) * (f.purchase_cost_last_6_months::DOUBLE - c.purchase_cost_last_6_months) + (f.total_series_count::DOUBLE - c.total_series_count) * (f.total_series_count::DOUBLE - c.total_series_count) + (f.remain_point::DOUBLE - c.remain_point) * (f.remain_point::DOUBLE - c.remain_point) + (f.age::DOUBLE - c.age) * (f.age::DOUBLE - c.age), c.cluster) AS rn
FROM ({{_parent_sample}}) f CROSS JOIN ({{parent_centroids}}) c
WHERE f.cluster IS NOT NULL AND CASE WHEN lower(f.recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.recent_purchase_in_months END IS NOT NULL AND CASE WHEN lower(f.total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.total_purchase_count END IS NOT NULL AND CASE WHEN lower(f.total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.total_purchase_amount END IS NOT NULL AND CASE WHEN lower(f.purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.purchase_freque_last_6_months END IS NOT NULL AND CASE WHEN lower(f.purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.purchase_cost_last_6_months END IS NOT NULL AND CASE WHEN lower(f.total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.total_series_count END IS NOT NULL AND CASE WHEN lower(f.remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.remain_point END IS NOT NULL AND CASE WHEN lower(f.age::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.age END IS NOT NULL

UNION ALL

SELECT f.source_file, f.cluster AS own, c.cluster_label,
       row_number() OVER (PARTITION BY f.source_file, f.sample_rank ORDER BY (f.age::DOUBLE - c.age) * (f.age::DOUBLE - c.age) + (f.ct_click::DOUBLE - c.ct_click) * (f.ct_click::DOUBLE - c.ct_click) + (f.ct_completed::DOUBLE - c.ct_completed) * (f.ct_completed::DOUBLE - c.ct_completed) + (f.video_count::DOUBLE - c.video_count) * (f.video_count::DOUBLE - c.video_count) + (f.ebook_count::DOUBLE - c.ebook_count) * (f.ebook_count::DOUBLE - c.ebook_count) + (f.lang::DOUBLE - c.lang) * (f.lang::DOUBLE - c.lang) + (f.social_history::DOUBLE - c.social_history) * (f.social_history::DOUBLE - c.social_history) + (f.encyclopedia::DOUBLE - c.encyclopedia) * (f.encyclopedia::DOUBLE - c.encyclopedia) + (f.math_science::DOUBLE - c.math_science) * (f.math_science::DOUBLE - c.math_science) + (f.culture_art::DOUBLE - c.culture_art) * (f.culture_art::DOUBLE - c.culture_art), c.cluster) AS rn
FROM ({{_child_sample}}) f CROSS JOIN ({{child_centroids}}) c
WHERE f.cluster IS NOT NULL AND CASE WHEN lower(f.age::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.age END IS NOT NULL AND CASE WHEN lower(f.ct_click::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.ct_click END IS NOT NULL AND CASE WHEN lower(f.ct_completed::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.ct_completed END IS NOT NULL AND CASE WHEN lower(f.video_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.video_count END IS NOT NULL AND CASE WHEN lower(f.ebook_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.ebook_count END IS NOT NULL AND CASE WHEN lower(f.lang::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.lang END IS NOT NULL AND CASE WHEN lower(f.social_history::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.social_history END IS NOT NULL AND CASE WHEN lower(f.encyclopedia::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.encyclopedia END IS NOT NULL AND CASE WHEN lower(f.math_science::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.math_science END IS NOT NULL AND CASE WHEN lower(f.culture_art::VARCHAR) LIKE '%nan%' THEN NULL ELSE f.culture_art END IS NOT NULL

)
SELECT source_file, own::INT AS cluster_label, count(*)::BIGINT AS rows, count(*) FILTER (WHERE cluster_label = own)::BIGINT AS agree,
       (count(*) FILTER (WHERE cluster_label = own))::DOUBLE / count(*) AS share
FROM a WHERE rn = 1 GROUP BY source_file, own
