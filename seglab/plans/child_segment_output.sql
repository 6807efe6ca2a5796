-- Child assignments as stored under run-date partition 2024-08-12.
SELECT '2024-08-12' AS stnd_ymd, child_id, cluster, cluster_label, distance FROM ({{segment_children}})
