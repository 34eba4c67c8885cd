WITH row_tags AS (SELECT unnest(list_distinct(string_split(lower(tags), ';'))) AS tag FROM week),
stops AS (SELECT lower(word) FROM stop_words),
words AS (
    SELECT regexp_replace(term, '''s$', '') AS word
    FROM (SELECT unnest(regexp_extract_all(tag, '[\p{L}\p{N}_][\p{L}\p{N}_'']*')) AS term FROM row_tags)
    WHERE NOT regexp_full_match(word, '\d+') AND word NOT IN (FROM stops)
)
SELECT shown AS word, count(*) AS weight, count(*)::DOUBLE / max(count(*)) OVER () AS relative_size
FROM (
    SELECT CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss' AND word[:-2] IN (FROM words)
                THEN word[:-2] ELSE word END AS shown
    FROM words
)
GROUP BY shown
ORDER BY weight DESC, shown
LIMIT 200
