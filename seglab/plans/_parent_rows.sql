SELECT * FROM labelled_profiles WHERE starts_with(source_file, 'parents_') AND ends_with(source_file, '.csv')
