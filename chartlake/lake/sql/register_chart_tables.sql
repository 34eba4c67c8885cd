SELECT 'videos' AS table_name, partition_dt, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM video_snapshots GROUP BY partition_dt
UNION ALL
SELECT 'videos_new', partition_dt, count(*), count(DISTINCT id) FROM staged_snapshots GROUP BY partition_dt
UNION ALL
SELECT 'categories', NULL, count(*), count(DISTINCT id) FROM category_snapshots
