-- Size and mean reading rates and book level per child segment, unassigned rows together.
SELECT cluster, cluster_label, count(*)::BIGINT AS children,
       avg(ct_click::DOUBLE) AS mean_ct_click, avg(ct_completed::DOUBLE) AS mean_ct_completed, avg(avg_book_idx) AS mean_avg_book_idx
FROM ({{segment_children}}) GROUP BY cluster, cluster_label
