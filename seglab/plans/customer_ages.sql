-- Age at 2024-08-12 of every customer from the newest record version.
WITH r AS (
  SELECT customer_id, updated_at,
         CASE WHEN regexp_full_match(birth_ymd, '[0-9]{8}') THEN try_strptime(birth_ymd, '%Y%m%d')::DATE END AS b
  FROM customer_records
),
y AS (SELECT *, (2024 - year(b))::INT AS y FROM r),
a AS (
  SELECT customer_id, updated_at,
         y - CASE WHEN b + to_years(y) > DATE '2024-08-12' THEN 1 ELSE 0 END AS age,
         b IS NOT NULL AS birth_valid
  FROM y
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST) AS rn FROM a
)
SELECT customer_id, age::BIGINT AS age, birth_valid FROM ranked WHERE rn = 1
