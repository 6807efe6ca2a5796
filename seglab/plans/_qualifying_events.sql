WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, member_code, book_code, event_day, action, age, age_range, gender, privilege_code,
         CASE WHEN regexp_full_match(event_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_day, '%Y-%m-%d')::DATE END AS day
  FROM reading_events
  WHERE action IN ('RMS_EB_RA', 'RMS_EB_RE', 'RMS_MO_DVS', 'RMS_MO_RE')
    AND media_format IN ('PDFC', 'PDF', 'CT', 'MP3', 'MP3T', 'APPB', 'ZIP', 'MP4A', 'MP4C')
)
SELECT e.*, mb.child_id, c.content_type, c.subject,
       CASE WHEN regexp_full_match(c.book_idx, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(c.book_idx) AS DOUBLE) END AS lvl
FROM e LEFT JOIN members mb ON e.member_code = mb.member_code
       LEFT JOIN contents c ON e.book_code = c.book_code
WHERE e.day BETWEEN DATE '2024-03-12' AND DATE '2024-08-12'
