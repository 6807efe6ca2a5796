-- Rows each dataset of a segmentation run holds for 2024-08-12.
SELECT 'parent_segments' AS dataset, count(*)::BIGINT AS rows FROM ({{segment_parents}})
UNION ALL SELECT 'parent_centroids', count(*) FROM ({{parent_centroids}})
UNION ALL SELECT 'child_segments', count(*) FROM ({{segment_children}})
UNION ALL SELECT 'child_centroids', count(*) FROM ({{child_centroids}})
