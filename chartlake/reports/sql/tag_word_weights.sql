WITH row_tags AS (SELECT unnest(list_distinct(string_split(lower(tags), ';'))) AS tag FROM week)
SELECT term, count(*) AS weight
FROM (SELECT unnest(regexp_extract_all(tag, '[\p{L}\p{N}_][\p{L}\p{N}_'']*')) AS term FROM row_tags)
WHERE term NOT IN ('a', 'and', 'of', 'the')
GROUP BY term
