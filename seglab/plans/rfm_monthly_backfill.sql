-- Purchase RFM as of the twelfth of each of the last twelve months, counting purchases up to each date.
WITH runs AS (SELECT unnest([DATE '2024-08-12', DATE '2024-07-12', DATE '2024-06-12', DATE '2024-05-12', DATE '2024-04-12', DATE '2024-03-12', DATE '2024-02-12', DATE '2024-01-12', DATE '2023-12-12', DATE '2023-11-12', DATE '2023-10-12', DATE '2023-09-12']) AS run_date),
p AS (
  SELECT DISTINCT ON (order_no) order_no, parent_id, amount, series_count,
         CASE WHEN regexp_full_match(purchase_ymd, '[0-9]{8}') THEN try_strptime(purchase_ymd, '%Y%m%d')::DATE END AS d
  FROM purchases
),
c AS (SELECT runs.run_date, p.* FROM p JOIN runs ON p.d >= runs.run_date - INTERVAL 24 MONTH AND p.d <= runs.run_date),
g AS (
  SELECT run_date, parent_id, max(d) AS last_d, count(*) AS n, sum(amount) AS amt,
         count(*) FILTER (WHERE d >= run_date - INTERVAL 12 MONTH) AS rn,
         sum(CASE WHEN d >= run_date - INTERVAL 12 MONTH THEN amount ELSE 0 END) AS ramt,
         max(series_count) AS series
  FROM c GROUP BY run_date, parent_id
)
SELECT run_date, parent_id,
       (12 * (year(run_date) - year(last_d)) + (month(run_date) - month(last_d))
        - CASE WHEN day(run_date) < day(last_d) AND NOT (run_date = last_day(run_date) AND last_d = last_day(last_d)) THEN 1 ELSE 0 END
        + 1)::BIGINT AS recent_purchase_in_months,
       n::BIGINT AS total_purchase_count, amt::DECIMAL(28,2) AS total_purchase_amount,
       rn::BIGINT AS purchase_freque_last_6_months, ramt::DECIMAL(28,2) AS purchase_cost_last_6_months, series::BIGINT AS total_series_count
FROM g
