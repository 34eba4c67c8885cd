WITH marked AS (
    SELECT *, bool_or(tag IS NULL OR partition_dt IS NULL) OVER (PARTITION BY item) AS damaged
    FROM tag_queue
),
usable AS (
    SELECT item, tag,
           coalesce(partition_dt,
                    try_cast(regexp_extract(item, '^tags_(\d{4}-\d\d-\d\d)', 1) AS DATE)) AS day
    FROM marked WHERE damaged AND tag IS NOT NULL AND day IS NOT NULL
)
SELECT day AS partition_dt, tag, min(item) AS source_item
FROM usable
WHERE NOT EXISTS (
    FROM marked WHERE NOT damaged AND marked.partition_dt = day AND marked.tag = usable.tag
)
GROUP BY ALL
