SELECT DISTINCT partition_dt, tag FROM raw_tags
