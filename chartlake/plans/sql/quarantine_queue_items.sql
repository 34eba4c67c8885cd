SELECT DATE '2024-01-29' AS quarantined_on, item,
       CASE WHEN bool_or(tag IS NULL) OVER items THEN 'null_tag'
            WHEN bool_or(partition_dt IS NULL) OVER items THEN 'null_day' END AS reason,
       partition_dt, tag
FROM tag_queue
WINDOW items AS (PARTITION BY item)
QUALIFY reason IS NOT NULL
