SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY md5('42:' || customer_id), customer_id, cluster NULLS FIRST) AS sample_rank
  FROM labelled_profiles WHERE starts_with(source_file, 'child_') AND ends_with(source_file, '.csv')
) WHERE sample_rank <= 5000
