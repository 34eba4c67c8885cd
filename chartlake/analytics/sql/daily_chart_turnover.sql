WITH days AS (SELECT DISTINCT id, partition_dt AS day FROM videos),
leavers AS (
    SELECT day + 1 AS day, count(*) AS n
    FROM days d WHERE NOT EXISTS (SELECT 1 FROM days n WHERE n.id = d.id AND n.day = d.day + 1)
    GROUP BY d.day
),
marked AS (
    SELECT day,
           EXISTS (SELECT 1 FROM days e WHERE e.id = d.id AND e.day < d.day) AS seen,
           EXISTS (SELECT 1 FROM days e WHERE e.id = d.id AND e.day = d.day - 1) AS stayed
    FROM days d
)
SELECT day AS partition_dt, count(*) AS n_videos, count(*) FILTER (NOT seen) AS n_new,
       count(*) FILTER (stayed) AS n_stayed, count(*) FILTER (seen AND NOT stayed) AS n_returned,
       coalesce(max(n), 0) AS n_left
FROM marked LEFT JOIN leavers USING (day)
GROUP BY day
