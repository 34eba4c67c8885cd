WITH all_uses AS (SELECT DISTINCT id, tag FROM folded_tags WHERE tag <> ''),
bar AS (SELECT greatest(3, count(DISTINCT id) / 500) AS videos FROM all_uses),
ones AS (FROM all_uses QUALIFY count(*) OVER (PARTITION BY tag) >= (FROM bar)),
twos AS (
    SELECT s.id, s.tag || ';' || o.tag AS tag_set, o.tag
    FROM ones s JOIN ones o ON o.id = s.id AND o.tag > s.tag
    QUALIFY count(*) OVER (PARTITION BY s.tag, o.tag) >= (FROM bar)
),
threes AS (
    SELECT s.id, s.tag_set || ';' || o.tag AS tag_set, o.tag
    FROM twos s JOIN ones o ON o.id = s.id AND o.tag > s.tag
    QUALIFY count(*) OVER (PARTITION BY s.tag_set, o.tag) >= (FROM bar)
),
fours AS (
    SELECT s.id, s.tag_set || ';' || o.tag AS tag_set, o.tag
    FROM threes s JOIN ones o ON o.id = s.id AND o.tag > s.tag
    QUALIFY count(*) OVER (PARTITION BY s.tag_set, o.tag) >= (FROM bar)
)
SELECT tag_set, len(string_split(tag_set, ';'))::INT AS set_size, count(*) AS n_videos
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY tag_set
