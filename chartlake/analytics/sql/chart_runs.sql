WITH days AS (
    SELECT id, day, max(views) AS views, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS run
    FROM (
        SELECT id, partition_dt::DATE AS day, view_count AS views FROM video_snapshots
        UNION ALL SELECT id, partition_dt::DATE, viewcount FROM legacy_snapshots
    )
    GROUP BY id, day
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY run)::INT AS run_number, min(day) AS first_day,
       max(day) AS last_day, count(*)::INT AS n_days, max(views) AS peak_views
FROM days
GROUP BY id, run
