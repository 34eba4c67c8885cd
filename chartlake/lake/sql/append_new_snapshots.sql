SELECT partition_dt, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT partition_dt, false AS added FROM video_snapshots
    UNION ALL
    SELECT partition_dt, true FROM (FROM staged_snapshots EXCEPT FROM video_snapshots)
)
GROUP BY partition_dt
