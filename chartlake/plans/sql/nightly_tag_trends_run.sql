WITH written AS (
    SELECT '2024-01-29_' || name AS row_key, tag, strftime(hour, 'value:%Y-%m-%d_%H') AS label
    FROM answer_points JOIN series_names USING (tag)
    WHERE day = DATE '2024-01-29' AND interest IS NOT NULL
      AND tag IN (SELECT tag FROM raw_tags WHERE partition_dt = DATE '2024-01-29')
    QUALIFY tag = min(tag) OVER (PARTITION BY name)
)
SELECT row_key, min(tag) AS source_tag, count(tag) AS new_cells, count(DISTINCT label) AS total_cells
FROM (
    SELECT row_key, tag, label FROM written
    UNION ALL
    SELECT row_key, NULL, label FROM newest_cells WHERE starts_with(row_key, '2024-01-29_')
)
GROUP BY row_key
