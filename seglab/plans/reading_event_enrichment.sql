-- Distinct reading events with child and content attributes.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, member_code, book_code, event_day, action FROM reading_events)
SELECT e.event_id, e.member_code, mb.child_id, e.event_day, e.action, c.content_type, c.subject,
       CASE WHEN regexp_full_match(c.book_idx, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(c.book_idx) AS DOUBLE) END AS book_level
FROM e LEFT JOIN members mb ON e.member_code = mb.member_code
       LEFT JOIN contents c ON e.book_code = c.book_code
