SELECT row_key, count(hour) AS n_hours, count(interest) AS n_readable,
       sum(interest)::BIGINT AS interest_sum, last_put_time
FROM (SELECT row_key, max(put_time) AT TIME ZONE 'UTC' AS last_put_time FROM trend_puts GROUP BY row_key)
LEFT JOIN hour_cells USING (row_key)
GROUP BY row_key, last_put_time
