SELECT (tags // 5 * 5)::INT AS bin_start, count(*) AS n,
       count(*)::DOUBLE / sum(count(*)) OVER () AS proportion
FROM (SELECT DISTINCT id, coalesce(len(string_split(tags, ';')), 0) AS tags FROM week)
GROUP BY bin_start
