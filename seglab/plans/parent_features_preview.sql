-- The five parent feature rows with the smallest parent numbers.
SELECT * FROM ({{parent_features}}) ORDER BY parent_id LIMIT 5
