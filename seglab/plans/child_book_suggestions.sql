-- Ten suggestions per child by ranking all books of its segment that it never opened.
WITH s AS (SELECT child_id, cluster_label FROM ({{segment_children}}) WHERE child_id IS NOT NULL AND cluster IS NOT NULL),
q AS ({{_qualifying_events}}),
b AS (SELECT s.cluster_label, q.book_code, count(DISTINCT s.child_id) AS readers FROM q JOIN s ON q.child_id = s.child_id GROUP BY ALL),
o AS (SELECT DISTINCT m.child_id, r.book_code FROM reading_events r JOIN members m ON r.member_code = m.member_code),
x AS (
  SELECT s.child_id, s.cluster_label, b.book_code, c.book_title, b.readers,
         row_number() OVER (PARTITION BY s.child_id ORDER BY b.readers DESC, b.book_code) AS rank
  FROM s JOIN b ON s.cluster_label = b.cluster_label JOIN contents c ON c.book_code = b.book_code
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.child_id = s.child_id AND o.book_code = b.book_code)
)
SELECT child_id, rank::INT AS rank, cluster_label, book_code, book_title, readers FROM x WHERE rank <= 10
