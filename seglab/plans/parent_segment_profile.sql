-- Size, share and mean spend, points, age and app use per parent segment.
WITH s AS ({{segment_parents}})
SELECT cluster, cluster_label, count(*)::BIGINT AS parents,
       count(*)::DOUBLE / (SELECT count(*) FROM s) AS share,
       avg(total_purchase_amount::DOUBLE) AS mean_total_purchase_amount,
       avg(remain_point::DOUBLE) AS mean_remain_point,
       avg(age::DOUBLE) AS mean_age,
       avg(months_since_last_visit::DOUBLE) AS mean_months_since_last_visit,
       avg(lounge_home_visit_count::DOUBLE) AS mean_lounge_home_visit_count
FROM s WHERE cluster IS NOT NULL GROUP BY cluster, cluster_label
