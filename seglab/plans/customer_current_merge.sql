-- Each customer's newest record version.
SELECT customer_id, birth_ymd, gender_code, status_code, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
           ORDER BY updated_at DESC NULLS LAST, birth_ymd DESC NULLS LAST, gender_code DESC NULLS LAST, status_code DESC NULLS LAST) AS rn
  FROM customer_records
) WHERE rn = 1
