-- Pairs of books by comparing the readers of all books.
WITH e AS (
  SELECT member_code, book_code, CASE WHEN regexp_full_match(event_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_day, '%Y-%m-%d')::DATE END AS day
  FROM reading_events
  WHERE action IN ('RMS_EB_RA', 'RMS_EB_RE', 'RMS_MO_DVS', 'RMS_MO_RE')
    AND media_format IN ('PDFC', 'PDF', 'CT', 'MP3', 'MP3T', 'APPB', 'ZIP', 'MP4A', 'MP4C')
),
r AS (SELECT DISTINCT book_code, child_id FROM e JOIN members USING (member_code) WHERE day IS NOT NULL AND child_id IS NOT NULL),
n AS (SELECT book_code, count(*) AS readers FROM r GROUP BY book_code),
c AS (
  SELECT a.book_code AS book_a, b.book_code AS book_b, count(*) AS common
  FROM r a JOIN r b ON a.child_id = b.child_id AND a.book_code < b.book_code
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT book_a, book_b, ta.book_title AS title_a, tb.book_title AS title_b, na.readers AS readers_a, nb.readers AS readers_b, common,
       common / (na.readers + nb.readers - common) AS share
FROM c JOIN n na ON na.book_code = book_a JOIN n nb ON nb.book_code = book_b
LEFT JOIN contents ta ON ta.book_code = book_a LEFT JOIN contents tb ON tb.book_code = book_b
WHERE common / (na.readers + nb.readers - common) >= 0.1
