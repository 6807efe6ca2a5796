-- The ten books read by the most distinct assigned children of each child segment.
WITH q AS ({{_qualifying_events}}),
s AS ({{segment_children}}),
r AS (
  SELECT s.cluster_label, q.book_code, count(DISTINCT q.child_id) AS children
  FROM q JOIN s ON q.child_id = s.child_id
  WHERE q.child_id IS NOT NULL AND s.cluster IS NOT NULL
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cluster_label ORDER BY children DESC, book_code) AS rank FROM r)
SELECT ranked.cluster_label, ranked.rank::INT AS rank, ranked.book_code, ranked.children::BIGINT AS children, c.book_title
FROM ranked LEFT JOIN contents c ON ranked.book_code = c.book_code
WHERE rank <= 10
