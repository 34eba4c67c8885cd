WITH RECURSIVE uses AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT id, tag FROM folded_tags WHERE tag <> '')
),
links AS (
    SELECT a.tag AS source, b.tag AS target
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.n, b.n
    HAVING count(*) >= 2 AND 10 * count(*) >= a.n + b.n - count(*)
),
reached(tag, origin) AS (
    SELECT source, source FROM links
    UNION
    SELECT target, origin FROM reached JOIN links ON source = tag WHERE origin < target
)
SELECT tag, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY tag
