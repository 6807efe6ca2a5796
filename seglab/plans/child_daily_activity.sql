-- Qualifying events, clicks and completions per child and day for as_of 2024-08-12.
WITH q AS ({{_qualifying_events}})
SELECT child_id, day AS event_day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE action IN ('RMS_EB_RA', 'RMS_MO_DVS'))::BIGINT AS clicks,
       count(*) FILTER (WHERE action IN ('RMS_EB_RE', 'RMS_MO_RE'))::BIGINT AS completions
FROM q GROUP BY child_id, day
