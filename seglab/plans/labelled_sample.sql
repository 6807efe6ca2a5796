-- At most 5,000 rows per labelled file, lowest by MD5 of '42:' || customer_id.
SELECT source_file, customer_id, cluster, sample_rank::INT AS sample_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY md5('42:' || customer_id), customer_id, cluster NULLS FIRST) AS sample_rank
  FROM labelled_profiles
) WHERE sample_rank <= 5000
