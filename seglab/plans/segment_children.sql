-- Child reading profiles for as_of 2024-08-12 with the nearest sampled child centroid (raw values).
WITH f AS ({{reading_profile}}),
c AS ({{child_centroids}}),
d AS (
  SELECT f.child_id AS k, c.cluster, c.cluster_label, (f.age::DOUBLE - c.age) * (f.age::DOUBLE - c.age) + (f.ct_click::DOUBLE - c.ct_click) * (f.ct_click::DOUBLE - c.ct_click) + (f.ct_completed::DOUBLE - c.ct_completed) * (f.ct_completed::DOUBLE - c.ct_completed) + (f.video_count::DOUBLE - c.video_count) * (f.video_count::DOUBLE - c.video_count) + (f.ebook_count::DOUBLE - c.ebook_count) * (f.ebook_count::DOUBLE - c.ebook_count) + (f.lang::DOUBLE - c.lang) * (f.lang::DOUBLE - c.lang) + (f.social_history::DOUBLE - c.social_history) * (f.social_history::DOUBLE - c.social_history) + (f.encyclopedia::DOUBLE - c.encyclopedia) * (f.encyclopedia::DOUBLE - c.encyclopedia) + (f.math_science::DOUBLE - c.math_science) * (f.math_science::DOUBLE - c.math_science) + (f.culture_art::DOUBLE - c.culture_art) * (f.culture_art::DOUBLE - c.culture_art) AS d2
  FROM f CROSS JOIN c WHERE f.age IS NOT NULL AND f.ct_click IS NOT NULL AND f.ct_completed IS NOT NULL AND f.video_count IS NOT NULL AND f.ebook_count IS NOT NULL AND f.lang IS NOT NULL AND f.social_history IS NOT NULL AND f.encyclopedia IS NOT NULL AND f.math_science IS NOT NULL AND f.culture_art IS NOT NULL
),
best AS (
  SELECT k, cluster, cluster_label, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY d2, cluster) AS rn FROM d
  ) WHERE rn = 1
)
SELECT r.child_id, r.age, r.age_range, r.gender, r.privilege_code, r.ct_click, r.ct_completed, r.avg_book_idx, r.video_count, r.ebook_count, r.pbook_count, r.lang, r.social_history, r.encyclopedia, r.math_science, r.culture_art, b.cluster::INT AS cluster, b.cluster_label::INT AS cluster_label, b.distance
FROM f AS r LEFT JOIN best b ON r.child_id IS NOT DISTINCT FROM b.k
