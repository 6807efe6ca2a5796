-- Child assignment in feature space standardized by the labelled child sample.
WITH st AS (SELECT avg(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_m, stddev_pop(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_s, min(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) = max(CASE WHEN lower(age::VARCHAR) LIKE '%nan%' THEN NULL ELSE age END) AS age_k,
         avg(CASE WHEN lower(ct_click::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_click END) AS ct_click_m, stddev_pop(CASE WHEN lower(ct_click::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_click END) AS ct_click_s, min(CASE WHEN lower(ct_click::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_click END) = max(CASE WHEN lower(ct_click::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_click END) AS ct_click_k,
         avg(CASE WHEN lower(ct_completed::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_completed END) AS ct_completed_m, stddev_pop(CASE WHEN lower(ct_completed::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_completed END) AS ct_completed_s, min(CASE WHEN lower(ct_completed::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_completed END) = max(CASE WHEN lower(ct_completed::VARCHAR) LIKE '%nan%' THEN NULL ELSE ct_completed END) AS ct_completed_k,
         avg(CASE WHEN lower(video_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE video_count END) AS video_count_m, stddev_pop(CASE WHEN lower(video_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE video_count END) AS video_count_s, min(CASE WHEN lower(video_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE video_count END) = max(CASE WHEN lower(video_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE video_count END) AS video_count_k,
         avg(CASE WHEN lower(ebook_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE ebook_count END) AS ebook_count_m, stddev_pop(CASE WHEN lower(ebook_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE ebook_count END) AS ebook_count_s, min(CASE WHEN lower(ebook_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE ebook_count END) = max(CASE WHEN lower(ebook_count::VARCHAR) LIKE '%nan%' THEN NULL ELSE ebook_count END) AS ebook_count_k,
         avg(CASE WHEN lower(lang::VARCHAR) LIKE '%nan%' THEN NULL ELSE lang END) AS lang_m, stddev_pop(CASE WHEN lower(lang::VARCHAR) LIKE '%nan%' THEN NULL ELSE lang END) AS lang_s, min(CASE WHEN lower(lang::VARCHAR) LIKE '%nan%' THEN NULL ELSE lang END) = max(CASE WHEN lower(lang::VARCHAR) LIKE '%nan%' THEN NULL ELSE lang END) AS lang_k,
         avg(CASE WHEN lower(social_history::VARCHAR) LIKE '%nan%' THEN NULL ELSE social_history END) AS social_history_m, stddev_pop(CASE WHEN lower(social_history::VARCHAR) LIKE '%nan%' THEN NULL ELSE social_history END) AS social_history_s, min(CASE WHEN lower(social_history::VARCHAR) LIKE '%nan%' THEN NULL ELSE social_history END) = max(CASE WHEN lower(social_history::VARCHAR) LIKE '%nan%' THEN NULL ELSE social_history END) AS social_history_k,
         avg(CASE WHEN lower(encyclopedia::VARCHAR) LIKE '%nan%' THEN NULL ELSE encyclopedia END) AS encyclopedia_m, stddev_pop(CASE WHEN lower(encyclopedia::VARCHAR) LIKE '%nan%' THEN NULL ELSE encyclopedia END) AS encyclopedia_s, min(CASE WHEN lower(encyclopedia::VARCHAR) LIKE '%nan%' THEN NULL ELSE encyclopedia END) = max(CASE WHEN lower(encyclopedia::VARCHAR) LIKE '%nan%' THEN NULL ELSE encyclopedia END) AS encyclopedia_k,
         avg(CASE WHEN lower(math_science::VARCHAR) LIKE '%nan%' THEN NULL ELSE math_science END) AS math_science_m, stddev_pop(CASE WHEN lower(math_science::VARCHAR) LIKE '%nan%' THEN NULL ELSE math_science END) AS math_science_s, min(CASE WHEN lower(math_science::VARCHAR) LIKE '%nan%' THEN NULL ELSE math_science END) = max(CASE WHEN lower(math_science::VARCHAR) LIKE '%nan%' THEN NULL ELSE math_science END) AS math_science_k,
         avg(CASE WHEN lower(culture_art::VARCHAR) LIKE '%nan%' THEN NULL ELSE culture_art END) AS culture_art_m, stddev_pop(CASE WHEN lower(culture_art::VARCHAR) LIKE '%nan%' THEN NULL ELSE culture_art END) AS culture_art_s, min(CASE WHEN lower(culture_art::VARCHAR) LIKE '%nan%' THEN NULL ELSE culture_art END) = max(CASE WHEN lower(culture_art::VARCHAR) LIKE '%nan%' THEN NULL ELSE culture_art END) AS culture_art_k FROM ({{_child_sample}})),
fr AS ({{reading_profile}}),
cr AS ({{child_centroids}}),
f AS (SELECT fr.child_id, CASE WHEN CASE WHEN lower(fr.age::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.age::DOUBLE END IS NULL THEN NULL WHEN st.age_k THEN 0.0 ELSE (fr.age::DOUBLE - st.age_m) / st.age_s END AS age,
         CASE WHEN CASE WHEN lower(fr.ct_click::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.ct_click::DOUBLE END IS NULL THEN NULL WHEN st.ct_click_k THEN 0.0 ELSE (fr.ct_click::DOUBLE - st.ct_click_m) / st.ct_click_s END AS ct_click,
         CASE WHEN CASE WHEN lower(fr.ct_completed::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.ct_completed::DOUBLE END IS NULL THEN NULL WHEN st.ct_completed_k THEN 0.0 ELSE (fr.ct_completed::DOUBLE - st.ct_completed_m) / st.ct_completed_s END AS ct_completed,
         CASE WHEN CASE WHEN lower(fr.video_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.video_count::DOUBLE END IS NULL THEN NULL WHEN st.video_count_k THEN 0.0 ELSE (fr.video_count::DOUBLE - st.video_count_m) / st.video_count_s END AS video_count,
         CASE WHEN CASE WHEN lower(fr.ebook_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.ebook_count::DOUBLE END IS NULL THEN NULL WHEN st.ebook_count_k THEN 0.0 ELSE (fr.ebook_count::DOUBLE - st.ebook_count_m) / st.ebook_count_s END AS ebook_count,
         CASE WHEN CASE WHEN lower(fr.lang::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.lang::DOUBLE END IS NULL THEN NULL WHEN st.lang_k THEN 0.0 ELSE (fr.lang::DOUBLE - st.lang_m) / st.lang_s END AS lang,
         CASE WHEN CASE WHEN lower(fr.social_history::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.social_history::DOUBLE END IS NULL THEN NULL WHEN st.social_history_k THEN 0.0 ELSE (fr.social_history::DOUBLE - st.social_history_m) / st.social_history_s END AS social_history,
         CASE WHEN CASE WHEN lower(fr.encyclopedia::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.encyclopedia::DOUBLE END IS NULL THEN NULL WHEN st.encyclopedia_k THEN 0.0 ELSE (fr.encyclopedia::DOUBLE - st.encyclopedia_m) / st.encyclopedia_s END AS encyclopedia,
         CASE WHEN CASE WHEN lower(fr.math_science::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.math_science::DOUBLE END IS NULL THEN NULL WHEN st.math_science_k THEN 0.0 ELSE (fr.math_science::DOUBLE - st.math_science_m) / st.math_science_s END AS math_science,
         CASE WHEN CASE WHEN lower(fr.culture_art::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE fr.culture_art::DOUBLE END IS NULL THEN NULL WHEN st.culture_art_k THEN 0.0 ELSE (fr.culture_art::DOUBLE - st.culture_art_m) / st.culture_art_s END AS culture_art FROM fr, st),
c AS (SELECT cr.cluster, cr.cluster_label, CASE WHEN CASE WHEN lower(cr.age::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.age::DOUBLE END IS NULL THEN NULL WHEN st.age_k THEN 0.0 ELSE (cr.age::DOUBLE - st.age_m) / st.age_s END AS age,
         CASE WHEN CASE WHEN lower(cr.ct_click::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.ct_click::DOUBLE END IS NULL THEN NULL WHEN st.ct_click_k THEN 0.0 ELSE (cr.ct_click::DOUBLE - st.ct_click_m) / st.ct_click_s END AS ct_click,
         CASE WHEN CASE WHEN lower(cr.ct_completed::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.ct_completed::DOUBLE END IS NULL THEN NULL WHEN st.ct_completed_k THEN 0.0 ELSE (cr.ct_completed::DOUBLE - st.ct_completed_m) / st.ct_completed_s END AS ct_completed,
         CASE WHEN CASE WHEN lower(cr.video_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.video_count::DOUBLE END IS NULL THEN NULL WHEN st.video_count_k THEN 0.0 ELSE (cr.video_count::DOUBLE - st.video_count_m) / st.video_count_s END AS video_count,
         CASE WHEN CASE WHEN lower(cr.ebook_count::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.ebook_count::DOUBLE END IS NULL THEN NULL WHEN st.ebook_count_k THEN 0.0 ELSE (cr.ebook_count::DOUBLE - st.ebook_count_m) / st.ebook_count_s END AS ebook_count,
         CASE WHEN CASE WHEN lower(cr.lang::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.lang::DOUBLE END IS NULL THEN NULL WHEN st.lang_k THEN 0.0 ELSE (cr.lang::DOUBLE - st.lang_m) / st.lang_s END AS lang,
         CASE WHEN CASE WHEN lower(cr.social_history::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.social_history::DOUBLE END IS NULL THEN NULL WHEN st.social_history_k THEN 0.0 ELSE (cr.social_history::DOUBLE - st.social_history_m) / st.social_history_s END AS social_history,
         CASE WHEN CASE WHEN lower(cr.encyclopedia::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.encyclopedia::DOUBLE END IS NULL THEN NULL WHEN st.encyclopedia_k THEN 0.0 ELSE (cr.encyclopedia::DOUBLE - st.encyclopedia_m) / st.encyclopedia_s END AS encyclopedia,
         CASE WHEN CASE WHEN lower(cr.math_science::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.math_science::DOUBLE END IS NULL THEN NULL WHEN st.math_science_k THEN 0.0 ELSE (cr.math_science::DOUBLE - st.math_science_m) / st.math_science_s END AS math_science,
         CASE WHEN CASE WHEN lower(cr.culture_art::DOUBLE::VARCHAR) LIKE '%nan%' THEN NULL ELSE cr.culture_art::DOUBLE END IS NULL THEN NULL WHEN st.culture_art_k THEN 0.0 ELSE (cr.culture_art::DOUBLE - st.culture_art_m) / st.culture_art_s END AS culture_art FROM cr, st),
d AS (
  SELECT f.child_id AS k, c.cluster, c.cluster_label, (f.age::DOUBLE - c.age) * (f.age::DOUBLE - c.age) + (f.ct_click::DOUBLE - c.ct_click) * (f.ct_click::DOUBLE - c.ct_click) + (f.ct_completed::DOUBLE - c.ct_completed) * (f.ct_completed::DOUBLE - c.ct_completed) + (f.video_count::DOUBLE - c.video_count) * (f.video_count::DOUBLE - c.video_count) + (f.ebook_count::DOUBLE - c.ebook_count) * (f.ebook_count::DOUBLE - c.ebook_count) + (f.lang::DOUBLE - c.lang) * (f.lang::DOUBLE - c.lang) + (f.social_history::DOUBLE - c.social_history) * (f.social_history::DOUBLE - c.social_history) + (f.encyclopedia::DOUBLE - c.encyclopedia) * (f.encyclopedia::DOUBLE - c.encyclopedia) + (f.math_science::DOUBLE - c.math_science) * (f.math_science::DOUBLE - c.math_science) + (f.culture_art::DOUBLE - c.culture_art) * (f.culture_art::DOUBLE - c.culture_art) AS d2
  FROM f CROSS JOIN c WHERE f.age IS NOT NULL AND f.ct_click IS NOT NULL AND f.ct_completed IS NOT NULL AND f.video_count IS NOT NULL AND f.ebook_count IS NOT NULL AND f.lang IS NOT NULL AND f.social_history IS NOT NULL AND f.encyclopedia IS NOT NULL AND f.math_science IS NOT NULL AND f.culture_art IS NOT NULL
),
best AS (
  SELECT k, cluster, cluster_label, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY d2, cluster) AS rn FROM d
  ) WHERE rn = 1
)
SELECT f.child_id, b.cluster::INT AS cluster, b.cluster_label::INT AS cluster_label, b.distance
FROM f LEFT JOIN best b ON f.child_id IS NOT DISTINCT FROM b.k
