SELECT item,
       CASE WHEN bool_or(tag IS NULL OR partition_dt IS NULL) THEN 'quarantined' ELSE 'done' END AS status,
       count(*) AS n_rows, count(DISTINCT tag) AS n_tags, min(partition_dt) AS first_day
FROM tag_queue
GROUP BY item
