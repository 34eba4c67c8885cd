SELECT partition_dt, tag FROM raw_tags WHERE partition_dt BETWEEN DATE '2024-01-22' AND DATE '2024-01-29'
EXCEPT
SELECT partition_dt, tag FROM tag_queue
