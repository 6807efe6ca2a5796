-- Per month: delivered rows, parents, parents restated with several balances, null balances.
WITH p AS (
  SELECT snapshot_month, parent_id, count(*) AS rows, count(DISTINCT points) + max(CASE WHEN points IS NULL THEN 1 ELSE 0 END) AS vals,
         count(*) FILTER (WHERE points IS NULL) AS nulls
  FROM point_snapshots GROUP BY ALL
)
SELECT snapshot_month, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS parents, count(*) FILTER (WHERE vals >= 2)::BIGINT AS restated,
       sum(nulls)::BIGINT AS null_points
FROM p GROUP BY snapshot_month
