-- Age at 2024-08-12 of each customer holding an eligible contract.
WITH ages AS ({{customer_ages}})
SELECT customer_id AS parent_id, age
FROM ages
WHERE customer_id IN (
  SELECT parent_id FROM contracts
  WHERE child_id IS NOT NULL AND status IN ('1', '3', '4', '6') AND org_code = '2000'
)
