-- Balance of each parent's newest snapshot; an undated snapshot ranks newest.
SELECT parent_id, points AS remain_point
FROM (
  SELECT parent_id, points,
         row_number() OVER (PARTITION BY parent_id
                            ORDER BY (snapshot_month IS NULL) DESC, snapshot_month DESC NULLS LAST, points DESC NULLS LAST) AS rn
  FROM point_snapshots
)
WHERE rn = 1
