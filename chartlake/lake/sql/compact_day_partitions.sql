SELECT partition_dt, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT id) AS n_videos
FROM (SELECT *, count(*) AS copies FROM video_snapshots GROUP BY ALL)
GROUP BY partition_dt
