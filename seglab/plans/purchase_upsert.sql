-- One row per distinct order number with its delivered values.
SELECT DISTINCT ON (order_no) order_no, parent_id, purchase_ymd, amount, series_count, channel FROM purchases
