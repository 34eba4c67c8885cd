WITH totals AS (
    SELECT channel_id, count(*) AS n_videos, sum(n)::BIGINT AS appearances, sum(views)::BIGINT AS total_views
    FROM (
        SELECT channel_id, count(*) AS n, max(view_count) AS views
        FROM week WHERE channel_id IS NOT NULL GROUP BY channel_id, id
    )
    GROUP BY channel_id
),
names AS (
    SELECT channel_id, first(channel_title ORDER BY partition_dt DESC, channel_title DESC) AS channel_title
    FROM week WHERE channel_title IS NOT NULL GROUP BY channel_id
)
SELECT channel_id, channel_title, n_videos, appearances, total_views,
       rank() OVER (ORDER BY n_videos DESC) AS place
FROM totals LEFT JOIN names USING (channel_id)
