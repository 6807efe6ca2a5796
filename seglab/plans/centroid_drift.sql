-- Each parent centroid's coordinates against the mean of the parents assigned to it.
WITH c AS ({{parent_centroids}}),
m AS (SELECT cluster, count(*) AS n, avg(recent_purchase_in_months::DOUBLE) AS m_recent_purchase_in_months, avg(total_purchase_count::DOUBLE) AS m_total_purchase_count, avg(total_purchase_amount::DOUBLE) AS m_total_purchase_amount, avg(purchase_freque_last_6_months::DOUBLE) AS m_purchase_freque_last_6_months, avg(purchase_cost_last_6_months::DOUBLE) AS m_purchase_cost_last_6_months, avg(total_series_count::DOUBLE) AS m_total_series_count, avg(remain_point::DOUBLE) AS m_remain_point, avg(age::DOUBLE) AS m_age FROM ({{segment_parents}}) WHERE cluster IS NOT NULL GROUP BY cluster)
SELECT c.cluster, 'recent_purchase_in_months' AS feature, c.recent_purchase_in_months AS centroid, m.m_recent_purchase_in_months AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_recent_purchase_in_months - c.recent_purchase_in_months AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'total_purchase_count' AS feature, c.total_purchase_count AS centroid, m.m_total_purchase_count AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_total_purchase_count - c.total_purchase_count AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'total_purchase_amount' AS feature, c.total_purchase_amount AS centroid, m.m_total_purchase_amount AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_total_purchase_amount - c.total_purchase_amount AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'purchase_freque_last_6_months' AS feature, c.purchase_freque_last_6_months AS centroid, m.m_purchase_freque_last_6_months AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_purchase_freque_last_6_months - c.purchase_freque_last_6_months AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'purchase_cost_last_6_months' AS feature, c.purchase_cost_last_6_months AS centroid, m.m_purchase_cost_last_6_months AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_purchase_cost_last_6_months - c.purchase_cost_last_6_months AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'total_series_count' AS feature, c.total_series_count AS centroid, m.m_total_series_count AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_total_series_count - c.total_series_count AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'remain_point' AS feature, c.remain_point AS centroid, m.m_remain_point AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_remain_point - c.remain_point AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
UNION ALL
SELECT c.cluster, 'age' AS feature, c.age AS centroid, m.m_age AS assigned_mean, coalesce(m.n, 0)::BIGINT AS assigned,
       m.m_age - c.age AS gap
FROM c LEFT JOIN m ON c.cluster = m.cluster
