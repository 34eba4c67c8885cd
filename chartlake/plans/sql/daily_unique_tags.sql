SELECT DISTINCT partition_dt, tag FROM raw_tags WHERE partition_dt = DATE '2024-01-29'
