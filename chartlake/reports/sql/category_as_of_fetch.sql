WITH titles AS (
    SELECT id, fetch_time, min(title) AS category
    FROM categories WHERE title IS NOT NULL AND fetch_time IS NOT NULL GROUP BY id, fetch_time
)
SELECT partition_dt, category, count(*) AS n_rows, count(DISTINCT v.id) AS n_videos
FROM (SELECT * FROM videos WHERE fetch_time IS NOT NULL) v
ASOF LEFT JOIN titles t ON t.id = v.category_id AND v.fetch_time >= t.fetch_time
GROUP BY partition_dt, category
