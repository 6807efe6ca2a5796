-- Purchase recency, frequency and spend per parent for as_of 2024-08-12.
WITH params AS (SELECT DATE '2024-08-12' AS as_of),
p AS (
  SELECT DISTINCT ON (order_no) order_no, parent_id, amount, series_count,
         CASE WHEN regexp_full_match(purchase_ymd, '[0-9]{8}') THEN try_strptime(purchase_ymd, '%Y%m%d')::DATE END AS d
  FROM purchases
),
c AS (SELECT p.* FROM p, params WHERE p.d >= params.as_of - INTERVAL 24 MONTH),
g AS (
  SELECT parent_id,
         max(d) AS last_d,
         count(*) AS total_purchase_count,
         sum(amount) AS total_purchase_amount,
         count(*) FILTER (WHERE d >= (SELECT as_of FROM params) - INTERVAL 12 MONTH) AS purchase_freque_last_6_months,
         sum(CASE WHEN d >= (SELECT as_of FROM params) - INTERVAL 12 MONTH THEN amount ELSE 0 END) AS purchase_cost_last_6_months,
         max(series_count) AS total_series_count
  FROM c GROUP BY parent_id
)
SELECT parent_id,
       (12 * (year(as_of) - year(last_d)) + (month(as_of) - month(last_d))
        - CASE WHEN day(as_of) < day(last_d) AND NOT (as_of = last_day(as_of) AND last_d = last_day(last_d)) THEN 1 ELSE 0 END
        + 1)::BIGINT AS recent_purchase_in_months,
       total_purchase_count::BIGINT AS total_purchase_count,
       total_purchase_amount::DECIMAL(28,2) AS total_purchase_amount,
       purchase_freque_last_6_months::BIGINT AS purchase_freque_last_6_months,
       purchase_cost_last_6_months::DECIMAL(28,2) AS purchase_cost_last_6_months,
       total_series_count::BIGINT AS total_series_count
FROM g, params
