SELECT encode(row_key) AS key, encode(split_part(label, ':', 1)) AS family,
       CASE WHEN contains(label, ':') THEN encode(label[position(':' IN label) + 1:]) END AS qualifier,
       encode(reading) AS value
FROM (
    FROM newest_cells
    UNION ALL SELECT row_key, 'meta:date', meta_date FROM newest_meta
    UNION ALL SELECT row_key, 'meta:tag', meta_tag FROM newest_meta
)
WHERE reading IS NOT NULL
