SELECT category_id, n_videos, delays[(n_videos + 1) // 2] AS median_seconds,
       delays[(9 * n_videos + 9) // 10] AS p90_seconds, delays[n_videos] AS max_seconds
FROM (
    SELECT category_id, count(*) AS n_videos, list(micros // 1000000 ORDER BY micros) AS delays
    FROM (
        SELECT min(category_id) AS category_id,
               epoch_us(min(fetch_time)) - epoch_us(min(published_at)) AS micros
        FROM videos GROUP BY id
    )
    WHERE micros >= 0
    GROUP BY category_id
)
