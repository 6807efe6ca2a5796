-- Qualifying events and distinct known children per valid event day.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, member_code,
         CASE WHEN regexp_full_match(event_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_day, '%Y-%m-%d')::DATE END AS day
  FROM reading_events
  WHERE action IN ('RMS_EB_RA', 'RMS_EB_RE', 'RMS_MO_DVS', 'RMS_MO_RE')
    AND media_format IN ('PDFC', 'PDF', 'CT', 'MP3', 'MP3T', 'APPB', 'ZIP', 'MP4A', 'MP4C')
)
SELECT day AS event_day, count(*)::BIGINT AS events, count(DISTINCT mb.child_id)::BIGINT AS children
FROM e LEFT JOIN members mb ON e.member_code = mb.member_code
WHERE day IS NOT NULL GROUP BY day
