SELECT partition_dt, count(*) AS n_rows,
       count(*) FILTER (no_fetch) AS bad_fetch_time,
       count(*) FILTER (other_day) AS wrong_day,
       count(*) FILTER (no_publication) AS bad_published_at,
       count(*) FILTER (negative) AS negative_counter,
       count(*) FILTER (unlisted) AS unknown_category,
       count(*) FILTER (NOT (no_fetch OR other_day OR no_publication OR negative OR unlisted)) AS n_valid
FROM (
    SELECT partition_dt,
           fetch_time IS NULL AS no_fetch,
           coalesce(fetch_time::DATE <> partition_dt, false) AS other_day,
           published_at IS NULL AS no_publication,
           coalesce(view_count < 0 OR like_count < 0 OR comment_count < 0, false) AS negative,
           category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories) AS unlisted
    FROM videos
)
GROUP BY partition_dt
