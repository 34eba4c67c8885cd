SELECT partition_dt, category_id,
       CASE WHEN category_id IS NULL THEN 'no_category'
            WHEN category_id NOT IN (SELECT id FROM categories) THEN 'unknown_id'
            ELSE 'not_fetched' END AS reason,
       count(*) AS n_rows, count(DISTINCT id) AS n_videos
FROM videos v
WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = v.category_id AND c.day = v.partition_dt)
GROUP BY partition_dt, category_id
