-- Parents per (raw label, standardized label) pair for as_of 2024-08-12.
SELECT r.cluster_label AS raw_label, s.cluster_label AS scaled_label, count(*)::BIGINT AS parents
FROM ({{segment_parents}}) r JOIN ({{parent_segments_standardized}}) s ON r.parent_id = s.parent_id
GROUP BY ALL
