-- Calendar differences from each distinct valid purchase date to 2024-08-12.
WITH params AS (SELECT DATE '2024-08-12' AS as_of),
d AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(purchase_ymd, '[0-9]{8}') THEN try_strptime(purchase_ymd, '%Y%m%d')::DATE END AS purchase_date
  FROM purchases
)
SELECT purchase_date,
       (12 * (year(as_of) - year(purchase_date)) + (month(as_of) - month(purchase_date))
        - CASE WHEN day(as_of) < day(purchase_date) AND NOT (as_of = last_day(as_of) AND purchase_date = last_day(purchase_date)) THEN 1 ELSE 0 END
        + 1)::BIGINT AS recency_months,
       (m - CASE WHEN purchase_date + to_months(m) > as_of THEN 1 ELSE 0 END)::INT AS elapsed_months,
       (y - CASE WHEN purchase_date + to_years(y) > as_of THEN 1 ELSE 0 END)::INT AS elapsed_years
FROM (SELECT purchase_date, as_of,
             (12 * (year(as_of) - year(purchase_date)) + month(as_of) - month(purchase_date))::INT AS m,
             (year(as_of) - year(purchase_date))::INT AS y
      FROM d, params) AS x
WHERE purchase_date IS NOT NULL
