-- Parent assignments as stored for run date 2024-08-12.
SELECT '2024-08-12' AS run_date, parent_id, cluster, cluster_label, distance FROM ({{segment_parents}})
