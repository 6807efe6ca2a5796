-- Eligible (parent, child) pairs per (parent label, child label).
WITH pairs AS (
  SELECT DISTINCT parent_id, child_id FROM contracts
  WHERE child_id IS NOT NULL AND status IN ('1', '3', '4', '6') AND org_code = '2000'
)
SELECT p.cluster_label AS parent_label, c.cluster_label AS child_label, count(*)::BIGINT AS pairs
FROM pairs JOIN ({{segment_parents}}) p ON pairs.parent_id = p.parent_id
           JOIN ({{segment_children}}) c ON pairs.child_id = c.child_id
WHERE c.cluster IS NOT NULL
GROUP BY ALL
