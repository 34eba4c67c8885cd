WITH winners AS (
    SELECT lower(row_key) AS new_key, label, reading FROM put_cells
    QUALIFY row_number() OVER (PARTITION BY new_key, label ORDER BY put_time DESC, put_id DESC) = 1
)
SELECT new_key AS row_key, n_old_keys, coalesce(cells, []) AS cells
FROM (SELECT lower(row_key) AS new_key, count(DISTINCT row_key) AS n_old_keys FROM trend_puts GROUP BY new_key)
LEFT JOIN (
    SELECT new_key, list({'label': label, 'reading': reading} ORDER BY label) AS cells
    FROM winners GROUP BY new_key
) USING (new_key)
