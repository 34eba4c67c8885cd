WITH keys AS (
    SELECT name AS tag, least(max(last_day), DATE '2024-01-29') AS as_of
    FROM (SELECT * FROM week_tag_stats ORDER BY counted DESC, tag LIMIT 3)
    JOIN series_names USING (tag)
    GROUP BY name
),
found AS (SELECT tag, hour, interest FROM dated_cells JOIN keys USING (tag, as_of))
SELECT hour, tag, interest
FROM (SELECT * FROM (SELECT DISTINCT hour FROM found), (SELECT DISTINCT tag FROM found))
LEFT JOIN found USING (hour, tag)
