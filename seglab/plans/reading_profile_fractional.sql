-- Per-child reading profile for as_of 2024-08-12, exact fractional rates.
WITH q AS ({{_qualifying_events}})
SELECT child_id,
       max(age)::INT AS age,
       max(age_range) AS age_range,
       max(gender) AS gender,
       max(privilege_code) AS privilege_code,
       (count(*) FILTER (WHERE action IN ('RMS_EB_RA', 'RMS_MO_DVS')))::DOUBLE / count(DISTINCT day) AS ct_click,
       (count(*) FILTER (WHERE action IN ('RMS_EB_RE', 'RMS_MO_RE')))::DOUBLE / count(DISTINCT day) AS ct_completed,
       avg(lvl) AS avg_book_idx,
       (count(*) FILTER (WHERE content_type = 'VIDEO'))::DOUBLE / count(DISTINCT day) AS video_count,
       (count(*) FILTER (WHERE content_type = 'EBOOK'))::DOUBLE / count(DISTINCT day) AS ebook_count,
       (count(*) FILTER (WHERE content_type = 'PBOOK'))::DOUBLE / count(DISTINCT day) AS pbook_count,
       (count(*) FILTER (WHERE subject = '언어'))::DOUBLE / count(DISTINCT day) AS lang,
       (count(*) FILTER (WHERE subject = '사회역사'))::DOUBLE / count(DISTINCT day) AS social_history,
       (count(*) FILTER (WHERE subject = '백과종합'))::DOUBLE / count(DISTINCT day) AS encyclopedia,
       (count(*) FILTER (WHERE subject = '수리과학'))::DOUBLE / count(DISTINCT day) AS math_science,
       (count(*) FILTER (WHERE subject = '문화예술'))::DOUBLE / count(DISTINCT day) AS culture_art
FROM q
GROUP BY child_id
