SELECT as_of, tag, count(DISTINCT id) AS counted
FROM (SELECT id, tag, partition_dt + unnest(range(8))::INT AS as_of FROM folded_tags WHERE tag <> '')
GROUP BY as_of, tag
