-- Each qualifying visit with every qualifying membership row of its user.
WITH q AS ({{_qualifying_visits}})
SELECT q.log_id, ms.contract_number, ms.parent_id, q.menu_name, q.ts AS visited_at
FROM q JOIN memberships ms ON q.user_seq = ms.user_seq
WHERE ms.subscriber_type = 'M' AND ms.member_status IN ('1', '3')
