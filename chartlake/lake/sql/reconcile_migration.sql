WITH current_rows AS (
    SELECT id, published_at, channel_id, description, channel_title, tags, category_id,
           default_audio_language, public_stats_viewable, view_count, like_count, comment_count,
           fetch_time, partition_dt
    FROM video_snapshots
),
counts AS (
    SELECT partition_dt, count(*) FILTER (kind = 'legacy') AS legacy_rows,
           count(*) FILTER (kind = 'current') AS current_rows,
           count(*) FILTER (kind = 'matched') AS matched_rows
    FROM (
        SELECT partition_dt, 'legacy' AS kind FROM legacy_snapshots
        UNION ALL SELECT partition_dt, 'current' FROM current_rows
        UNION ALL SELECT partition_dt, 'matched' FROM (FROM current_rows INTERSECT ALL FROM legacy_snapshots)
    )
    GROUP BY partition_dt
)
SELECT *, legacy_rows - matched_rows AS missing_rows, current_rows - matched_rows AS extra_rows
FROM counts
WHERE legacy_rows > 0
