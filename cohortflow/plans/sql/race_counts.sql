SELECT record_id,
       len(list_filter(races, lambda x: upper(rtrim(x)) = 'W')) AS race_w,
       len(list_filter(races, lambda x: upper(rtrim(x)) = 'A')) AS race_a,
       len(list_filter(races, lambda x: upper(rtrim(x)) = 'B')) AS race_b,
       len(list_filter(races, lambda x: upper(rtrim(x)) = 'I')) AS race_i,
       len(list_filter(races, lambda x: upper(rtrim(x)) = 'P')) AS race_p,
       len(list_filter(races, lambda x: upper(rtrim(x)) = 'X')) AS race_x,
       len(races) - len(list_filter(races, lambda x: upper(rtrim(x)) IN ('W', 'A', 'B', 'I', 'P', 'X'))) AS race_other
FROM students
