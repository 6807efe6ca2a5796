SELECT v.*, pr.material_name IS NOT NULL AS product_view
FROM (SELECT DISTINCT log_id, parent_id, menu_name, visited_at FROM ({{visit_attribution}})) v
JOIN ({{product_code_extract}}) pr ON pr.log_id = v.log_id
