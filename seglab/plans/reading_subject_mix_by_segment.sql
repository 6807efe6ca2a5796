-- Share of each child segment's qualifying events per subject as stored.
WITH q AS ({{_qualifying_events}}),
s AS ({{segment_children}}),
e AS (SELECT s.cluster_label, q.subject FROM q LEFT JOIN s ON q.child_id IS NOT DISTINCT FROM s.child_id),
g AS (SELECT cluster_label, subject, count(*) AS events FROM e GROUP BY ALL)
SELECT cluster_label, subject, events::BIGINT AS events,
       events::DOUBLE / sum(events) OVER (PARTITION BY cluster_label) AS share
FROM g
