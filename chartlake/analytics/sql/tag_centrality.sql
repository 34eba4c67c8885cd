WITH RECURSIVE uses AS (
    SELECT DISTINCT id, tag FROM folded_tags WHERE tag <> '' AND partition_dt >= DATE '2024-01-22'
),
links AS (
    SELECT a.tag AS source, b.tag AS target,
           count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY a.tag) AS share
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag <> b.tag GROUP BY a.tag, b.tag
),
nodes AS (SELECT source AS tag, count(*) AS n_links, count(*) OVER () AS n FROM links GROUP BY source),
scores(tag, n, score, iteration) AS (
    SELECT tag, n, 1::DOUBLE / n, 0 FROM nodes
    UNION ALL
    SELECT target, n, 0.15::DOUBLE / n + 0.85 * sum(score * share), iteration + 1
    FROM scores JOIN links ON source = tag WHERE iteration < 20 GROUP BY target, n, iteration
)
SELECT tag, n_links, score FROM scores JOIN nodes USING (tag) WHERE iteration = 20
