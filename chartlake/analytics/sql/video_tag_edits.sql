WITH steps AS (
    SELECT id, partition_dt, lag(partition_dt) OVER (PARTITION BY id ORDER BY partition_dt) AS previous_day
    FROM (SELECT DISTINCT id, partition_dt FROM videos)
    QUALIFY previous_day IS NOT NULL
),
later AS (SELECT steps.*, tag FROM steps JOIN folded_tags USING (id, partition_dt) WHERE tag <> ''),
earlier AS (
    SELECT steps.*, tag
    FROM steps JOIN folded_tags t ON t.id = steps.id AND t.partition_dt = previous_day WHERE tag <> ''
)
SELECT id, partition_dt, tag, 'added' AS edit, previous_day FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT id, partition_dt, tag, 'removed', previous_day FROM (FROM earlier EXCEPT FROM later)
