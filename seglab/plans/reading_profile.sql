-- Per-child reading profile for as_of 2024-08-12, rates truncated.
WITH q AS ({{_qualifying_events}})
SELECT child_id,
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
GROUP BY child_id
