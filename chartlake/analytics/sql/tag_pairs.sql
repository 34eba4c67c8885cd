WITH uses AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT id, tag FROM folded_tags WHERE tag <> '' AND partition_dt >= DATE '2024-01-22')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       (count(*) * (SELECT count(DISTINCT id) FROM uses))::DOUBLE / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
