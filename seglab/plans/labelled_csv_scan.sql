-- Every labelled profile row.
SELECT customer_id, source_file, cluster, recent_purchase_in_months, total_purchase_count, total_purchase_amount,
       purchase_freque_last_6_months, purchase_cost_last_6_months, total_series_count, remain_point, age,
       months_since_last_visit, lounge_home_visit_count, search_count_total, mtrl_search_count, ai_reading_coaching_total,
       ct_click, ct_completed, video_count, ebook_count, lang, social_history, encyclopedia, math_science, culture_art
FROM labelled_profiles
