-- Kaplan-Meier curve of the days until each segment's parents buy again.
WITH seg AS ({{segment_parents}}),
days AS (
  SELECT DISTINCT parent_id, d FROM (
    SELECT parent_id, CASE WHEN regexp_full_match(purchase_ymd, '[0-9]{8}') THEN try_strptime(purchase_ymd, '%Y%m%d')::DATE END AS d FROM purchases
  ) WHERE d BETWEEN DATE '2022-08-12' AND DATE '2024-08-12'
),
waits AS (
  SELECT cluster_label, following IS NOT NULL AS ended, coalesce(following, DATE '2024-08-12') - d AS days FROM (
    SELECT seg.cluster_label, d, lead(d) OVER (PARTITION BY days.parent_id ORDER BY d) AS following FROM days JOIN seg ON seg.parent_id = days.parent_id
  )
),
ended AS (SELECT cluster_label, days, count(*) AS bought FROM waits WHERE ended GROUP BY ALL),
risk AS (
  SELECT e.cluster_label, e.days, (SELECT count(*) FROM waits w WHERE w.cluster_label = e.cluster_label AND w.days >= e.days) AS at_risk, e.bought FROM ended e
)
SELECT cluster_label, days::INT AS days, at_risk, bought, product(1 - bought / at_risk) OVER (PARTITION BY cluster_label ORDER BY days) AS still_waiting FROM risk
