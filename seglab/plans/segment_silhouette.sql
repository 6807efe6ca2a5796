-- Silhouettes of all parents and children from the distances of all pairs.
WITH p AS (SELECT row_number() OVER () AS id, * FROM ({{segment_parents}})),
c AS (SELECT row_number() OVER () AS id, * FROM ({{segment_children}}) WHERE child_id IS NOT NULL AND cluster IS NOT NULL),
d AS (
  SELECT 'parents' AS population, x.id, x.cluster_label, y.cluster_label AS other,
         sum((x.recent_purchase_in_months - y.recent_purchase_in_months)::DECIMAL(19, 2) * (x.recent_purchase_in_months - y.recent_purchase_in_months)::DECIMAL(19, 2)
           + (x.total_purchase_count - y.total_purchase_count)::DECIMAL(19, 2) * (x.total_purchase_count - y.total_purchase_count)::DECIMAL(19, 2)
           + (x.total_purchase_amount - y.total_purchase_amount)::DECIMAL(19, 2) * (x.total_purchase_amount - y.total_purchase_amount)::DECIMAL(19, 2)
           + (x.purchase_freque_last_6_months - y.purchase_freque_last_6_months)::DECIMAL(19, 2) * (x.purchase_freque_last_6_months - y.purchase_freque_last_6_months)::DECIMAL(19, 2)
           + (x.purchase_cost_last_6_months - y.purchase_cost_last_6_months)::DECIMAL(19, 2) * (x.purchase_cost_last_6_months - y.purchase_cost_last_6_months)::DECIMAL(19, 2)
           + (x.total_series_count - y.total_series_count)::DECIMAL(19, 2) * (x.total_series_count - y.total_series_count)::DECIMAL(19, 2)
           + (x.remain_point - y.remain_point)::DECIMAL(19, 2) * (x.remain_point - y.remain_point)::DECIMAL(19, 2)
           + (x.age - y.age)::DECIMAL(19, 2) * (x.age - y.age)::DECIMAL(19, 2))::DOUBLE AS total, count(*) AS n
  FROM p x JOIN p y ON x.id <> y.id GROUP BY ALL
  UNION ALL
  SELECT 'children', x.id, x.cluster_label, y.cluster_label,
         sum((x.age - y.age)::DECIMAL(19, 2) * (x.age - y.age)::DECIMAL(19, 2)
           + (x.ct_click - y.ct_click)::DECIMAL(19, 2) * (x.ct_click - y.ct_click)::DECIMAL(19, 2)
           + (x.ct_completed - y.ct_completed)::DECIMAL(19, 2) * (x.ct_completed - y.ct_completed)::DECIMAL(19, 2)
           + (x.video_count - y.video_count)::DECIMAL(19, 2) * (x.video_count - y.video_count)::DECIMAL(19, 2)
           + (x.ebook_count - y.ebook_count)::DECIMAL(19, 2) * (x.ebook_count - y.ebook_count)::DECIMAL(19, 2)
           + (x.lang - y.lang)::DECIMAL(19, 2) * (x.lang - y.lang)::DECIMAL(19, 2)
           + (x.social_history - y.social_history)::DECIMAL(19, 2) * (x.social_history - y.social_history)::DECIMAL(19, 2)
           + (x.encyclopedia - y.encyclopedia)::DECIMAL(19, 2) * (x.encyclopedia - y.encyclopedia)::DECIMAL(19, 2)
           + (x.math_science - y.math_science)::DECIMAL(19, 2) * (x.math_science - y.math_science)::DECIMAL(19, 2)
           + (x.culture_art - y.culture_art)::DECIMAL(19, 2) * (x.culture_art - y.culture_art)::DECIMAL(19, 2))::DOUBLE, count(*)
  FROM c x JOIN c y ON x.id <> y.id GROUP BY ALL
),
ab AS (
  SELECT population, id, cluster_label, min(total / n) FILTER (other = cluster_label) AS a, min(total / n) FILTER (other <> cluster_label) AS b
  FROM d GROUP BY ALL
),
s AS (SELECT *, CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS value FROM ab)
SELECT population, cluster_label, count(*) AS members, avg(value) AS silhouette, count_if(value < -1e-9)::BIGINT AS misplaced
FROM s GROUP BY population, cluster_label
