SELECT date_trunc('hour', v.fetch_time) AS hour_start, c.title AS category, count(*) AS n_rows,
       count(DISTINCT v.id) AS n_videos
FROM videos v
JOIN (SELECT DISTINCT id, day, title FROM categories WHERE title IS NOT NULL) c
  ON c.id = v.category_id AND c.day = v.partition_dt
WHERE v.fetch_time IS NOT NULL
GROUP BY hour_start, c.title
