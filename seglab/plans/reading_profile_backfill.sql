-- Per-child reading profiles as of the twelfth of each of the last twelve months.
WITH runs AS (SELECT unnest([DATE '2024-08-12', DATE '2024-07-12', DATE '2024-06-12', DATE '2024-05-12', DATE '2024-04-12', DATE '2024-03-12', DATE '2024-02-12', DATE '2024-01-12', DATE '2023-12-12', DATE '2023-11-12', DATE '2023-10-12', DATE '2023-09-12']) AS run_date),
e AS (
  SELECT DISTINCT ON (event_id) event_id, member_code, book_code, action, age, age_range, gender, privilege_code,
         CASE WHEN regexp_full_match(event_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_day, '%Y-%m-%d')::DATE END AS day
  FROM reading_events
  WHERE action IN ('RMS_EB_RA', 'RMS_EB_RE', 'RMS_MO_DVS', 'RMS_MO_RE')
    AND media_format IN ('PDFC', 'PDF', 'CT', 'MP3', 'MP3T', 'APPB', 'ZIP', 'MP4A', 'MP4C')
),
q AS (
  SELECT runs.run_date, e.*, mb.child_id, c.content_type, c.subject,
         CASE WHEN regexp_full_match(c.book_idx, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(c.book_idx) AS DOUBLE) END AS lvl
  FROM e JOIN runs ON e.day BETWEEN runs.run_date - INTERVAL 5 MONTH AND runs.run_date
         LEFT JOIN members mb ON e.member_code = mb.member_code
         LEFT JOIN contents c ON e.book_code = c.book_code
)
SELECT run_date, child_id,
       max(age)::INT AS age,
       max(age_range) AS age_range,
       max(gender) AS gender,
       max(privilege_code) AS privilege_code,
       (count(*) FILTER (WHERE action IN ('RMS_EB_RA', 'RMS_MO_DVS')) // count(DISTINCT day))::BIGINT AS ct_click,
       (count(*) FILTER (WHERE action IN ('RMS_EB_RE', 'RMS_MO_RE')) // count(DISTINCT day))::BIGINT AS ct_completed,
       avg(lvl) AS avg_book_idx,
       (count(*) FILTER (WHERE content_type = 'VIDEO') // count(DISTINCT day))::BIGINT AS video_count,
       (count(*) FILTER (WHERE content_type = 'EBOOK') // count(DISTINCT day))::BIGINT AS ebook_count,
       (count(*) FILTER (WHERE content_type = 'PBOOK') // count(DISTINCT day))::BIGINT AS pbook_count,
       (count(*) FILTER (WHERE subject = '언어') // count(DISTINCT day))::BIGINT AS lang,
       (count(*) FILTER (WHERE subject = '사회역사') // count(DISTINCT day))::BIGINT AS social_history,
       (count(*) FILTER (WHERE subject = '백과종합') // count(DISTINCT day))::BIGINT AS encyclopedia,
       (count(*) FILTER (WHERE subject = '수리과학') // count(DISTINCT day))::BIGINT AS math_science,
       (count(*) FILTER (WHERE subject = '문화예술') // count(DISTINCT day))::BIGINT AS culture_art
FROM q
GROUP BY run_date, child_id
