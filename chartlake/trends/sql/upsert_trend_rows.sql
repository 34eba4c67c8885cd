SELECT row_key, meta_date, meta_tag, last_put_time, coalesce(cells, []) AS cells
FROM (SELECT row_key, max(put_time) AT TIME ZONE 'UTC' AS last_put_time FROM trend_puts GROUP BY row_key)
LEFT JOIN newest_meta USING (row_key)
LEFT JOIN (
    SELECT row_key, list({'label': label, 'reading': reading} ORDER BY label) AS cells
    FROM newest_cells GROUP BY row_key
) USING (row_key)
