-- Customers with records holding eligible contracts, with contract and child counts.
SELECT parent_id, count(*)::BIGINT AS eligible_contracts, count(DISTINCT child_id)::BIGINT AS children
FROM contracts
WHERE child_id IS NOT NULL AND status IN ('1', '3', '4', '6') AND org_code = '2000'
  AND parent_id IN (SELECT customer_id FROM customer_records)
GROUP BY parent_id
