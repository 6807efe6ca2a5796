-- Customers' age, codes and points as known at each of the 36 monthly run dates up to 2024-08-12.
WITH runs AS (SELECT (DATE '2024-08-12' - to_months(i::INT))::DATE AS run_date FROM range(36) t(i)),
v AS (
  SELECT run_date, customer_id, gender_code, status_code, updated_at::TIMESTAMP AS updated_at,
         CASE WHEN regexp_full_match(birth_ymd, '[0-9]{8}') THEN try_strptime(birth_ymd, '%Y%m%d')::DATE END AS b
  FROM customer_records JOIN runs ON updated_at IS NULL OR updated_at <= run_date::TIMESTAMP
),
a AS (
  SELECT *, (year(run_date) - year(b))::INT - CASE WHEN b + to_years((year(run_date) - year(b))::INT) > run_date THEN 1 ELSE 0 END AS age FROM v
),
state AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, customer_id ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST,
                               gender_code DESC NULLS LAST, status_code DESC NULLS LAST) AS rn
  FROM a
),
p AS (
  SELECT run_date, parent_id, points,
         row_number() OVER (PARTITION BY run_date, parent_id
                            ORDER BY (snapshot_month IS NULL) DESC, snapshot_month DESC, points DESC NULLS LAST) AS rn
  FROM point_snapshots JOIN runs ON snapshot_month IS NULL OR snapshot_month < strftime(run_date, '%Y%m')
)
SELECT s.run_date, s.customer_id, s.age::BIGINT AS age, s.gender_code, s.status_code, s.updated_at, p.points AS remain_point
FROM state s LEFT JOIN p ON p.run_date = s.run_date AND p.parent_id = s.customer_id AND p.rn = 1
WHERE s.rn = 1
