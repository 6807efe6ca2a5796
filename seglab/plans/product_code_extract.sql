-- Product number leading each visit's parameters and its product name.
WITH v AS (
  SELECT DISTINCT ON (log_id) log_id,
         CASE WHEN starts_with(menu_params, 'prdMstCd=') THEN nullif(split_part(substr(menu_params, 10), '&', 1), '') END AS product_code
  FROM menu_log
)
SELECT v.log_id, v.product_code, mt.material_name
FROM v LEFT JOIN materials mt ON mt.material_id = v.product_code
