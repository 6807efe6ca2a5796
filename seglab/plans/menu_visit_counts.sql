-- Qualifying visits and the latest one per parent and exact menu name.
WITH q AS ({{_qualifying_visits}})
SELECT ms.parent_id, q.menu_name, count(*)::BIGINT AS visits, max(q.ts) AS last_visit
FROM q JOIN memberships ms ON q.user_seq = ms.user_seq
WHERE ms.subscriber_type = 'M' AND ms.member_status IN ('1', '3')
GROUP BY ms.parent_id, q.menu_name
