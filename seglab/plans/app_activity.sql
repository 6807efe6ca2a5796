-- App usage per parent for as_of 2024-08-12; a visit counts once per qualifying membership row.
WITH q AS ({{_qualifying_visits}}),
ms AS (SELECT parent_id, user_seq FROM memberships WHERE subscriber_type = 'M' AND member_status IN ('1', '3')),
pc AS (
  SELECT q.*, CASE WHEN starts_with(menu_params, 'prdMstCd=') THEN nullif(split_part(substr(menu_params, 10), '&', 1), '') END AS product_code
  FROM q
),
j AS (
  SELECT ms.parent_id, pc.ts, pc.menu_name,
         EXISTS (SELECT 1 FROM materials mt WHERE mt.material_id = pc.product_code AND mt.material_name IS NOT NULL) AS resolved
  FROM pc JOIN ms ON pc.user_seq = ms.user_seq
)
SELECT parent_id,
       date_sub('month', max(ts), TIMESTAMP '2024-08-12 00:00:00')::INT AS months_since_last_visit,
       count(*) FILTER (WHERE menu_name = '라운지 홈')::BIGINT AS lounge_home_visit_count,
       count(*) FILTER (WHERE menu_name = '북클럽몰>검색결과 상품 목록')::BIGINT AS search_count_total,
       count(*) FILTER (WHERE resolved)::BIGINT AS mtrl_search_count,
       count(*) FILTER (WHERE menu_name = 'AI독서코칭')::BIGINT AS ai_reading_coaching_total
FROM j GROUP BY parent_id
