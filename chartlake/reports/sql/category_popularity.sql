SELECT c.title AS category, count(DISTINCT w.id) AS number_of_videos
FROM week w JOIN categories c ON c.id = w.category_id AND c.day = w.partition_dt
GROUP BY c.title
