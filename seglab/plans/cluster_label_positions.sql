-- Position of each label among the sorted labels of its file's sample.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY md5('42:' || customer_id), customer_id, cluster NULLS FIRST) AS rn
    FROM labelled_profiles
  ) WHERE rn <= 5000
), l AS (SELECT DISTINCT source_file, cluster FROM s WHERE cluster IS NOT NULL)
SELECT source_file, cluster::INT AS cluster_label, (dense_rank() OVER (PARTITION BY source_file ORDER BY cluster) - 1)::INT AS position FROM l
