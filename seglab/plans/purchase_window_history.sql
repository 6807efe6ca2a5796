-- The twelve months up to every day since each parent's first purchase, joined day by day and grouped into unbroken runs.
WITH p AS (
  SELECT DISTINCT ON (order_no) order_no, parent_id, amount,
         CASE WHEN regexp_full_match(purchase_ymd, '[0-9]{8}') THEN try_strptime(purchase_ymd, '%Y%m%d')::DATE END AS d
  FROM purchases
),
k AS (SELECT * FROM p WHERE parent_id IS NOT NULL AND d <= DATE '2024-08-12'),
every_day AS (
  SELECT parent_id, unnest(generate_series(min(d)::TIMESTAMP, TIMESTAMP '2024-08-12', INTERVAL 1 DAY))::DATE AS x FROM k GROUP BY parent_id
),
w AS (
  SELECT e.parent_id, e.x, count(k.order_no) AS purchases, coalesce(sum(k.amount), 0)::DECIMAL(28, 2) AS amount, count(DISTINCT k.d) AS purchase_days
  FROM every_day e LEFT JOIN k ON k.parent_id = e.parent_id AND k.d BETWEEN (e.x - INTERVAL 12 MONTH)::DATE AND e.x
  GROUP BY e.parent_id, e.x
),
marked AS (
  SELECT *, CASE WHEN (purchases, amount, purchase_days) = lag((purchases, amount, purchase_days)) OVER (PARTITION BY parent_id ORDER BY x) THEN 0 ELSE 1 END AS fresh FROM w
),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY parent_id ORDER BY x) AS run FROM marked)
SELECT parent_id, min(x) AS first_day, max(x) AS last_day, any_value(purchases) AS purchases, any_value(amount) AS amount, any_value(purchase_days) AS purchase_days
FROM runs GROUP BY parent_id, run
