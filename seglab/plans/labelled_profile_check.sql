-- Rows, labelled rows, labels and incomplete rows per labelled file.
SELECT source_file, count(*)::BIGINT AS rows, count(cluster)::BIGINT AS labelled_rows, count(DISTINCT cluster)::BIGINT AS labels,
       count(*) FILTER (WHERE
         CASE WHEN starts_with(source_file, 'parents_') AND ends_with(source_file, '.csv') THEN (CASE WHEN lower(recent_purchase_in_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE recent_purchase_in_months END IS NULL OR CASE WHEN lower(total_purchase_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_count END IS NULL OR CASE WHEN lower(total_purchase_amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_purchase_amount END IS NULL OR CASE WHEN lower(purchase_freque_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_freque_last_6_months END IS NULL OR CASE WHEN lower(purchase_cost_last_6_months::VARCHAR) LIKE '%nan%' THEN NULL ELSE purchase_cost_last_6_months END IS NULL OR CASE WHEN lower(total_series_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_series_count END IS NULL OR CASE WHEN lower(remain_point::VARCHAR) LIKE '%nan%' THEN NULL ELSE remain_point END IS NULL OR CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END IS NULL OR CASE WHEN lower(months_since_last_visit::VARCHAR) LIKE '%nan%' THEN NULL ELSE months_since_last_visit END IS NULL OR CASE WHEN lower(lounge_home_visit_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE lounge_home_visit_count END IS NULL OR CASE WHEN lower(search_count_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE search_count_total END IS NULL OR CASE WHEN lower(mtrl_search_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE mtrl_search_count END IS NULL OR CASE WHEN lower(ai_reading_coaching_total::VARCHAR) LIKE '%nan%' THEN NULL ELSE ai_reading_coaching_total END IS NULL)
              WHEN starts_with(source_file, 'child_') AND ends_with(source_file, '.csv') THEN (CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END IS NULL OR CASE WHEN lower(ct_click::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_click END IS NULL OR CASE WHEN lower(ct_completed::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_completed END IS NULL OR CASE WHEN lower(video_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE video_count END IS NULL OR CASE WHEN lower(ebook_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE ebook_count END IS NULL OR CASE WHEN lower(lang::VARCHAR) LIKE '%nan%' THEN NULL ELSE lang END IS NULL OR CASE WHEN lower(social_history::VARCHAR) LIKE '%nan%' THEN NULL ELSE social_history END IS NULL OR CASE WHEN lower(encyclopedia::VARCHAR) LIKE '%nan%' THEN NULL ELSE encyclopedia END IS NULL OR CASE WHEN lower(math_science::VARCHAR) LIKE '%nan%' THEN NULL ELSE math_science END IS NULL OR CASE WHEN lower(culture_art::VARCHAR) LIKE '%nan%' THEN NULL ELSE culture_art END IS NULL)
              ELSE false END)::BIGINT AS nan_rows
FROM labelled_profiles GROUP BY source_file
