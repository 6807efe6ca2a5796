-- Both populations' centroids as stored for 2024-08-12, coordinates in feature order.
SELECT 'parents' AS population, '2024-08-12' AS run_date, cluster, cluster_label,
       [recent_purchase_in_months, total_purchase_count, total_purchase_amount, purchase_freque_last_6_months,
        purchase_cost_last_6_months, total_series_count, remain_point, age] AS features
FROM ({{parent_centroids}})
UNION ALL
SELECT 'children', '2024-08-12', cluster, cluster_label,
       [age, ct_click, ct_completed, video_count, ebook_count, lang, social_history, encyclopedia, math_science, culture_art]
FROM ({{child_centroids}})
