SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT lag(instant) OVER (ORDER BY instant) AS gap_start, instant AS gap_end
    FROM instants
    WHERE instant IS NOT NULL
      AND text IN (SELECT fetch_time FROM video_snapshots UNION SELECT fetchtime FROM legacy_snapshots)
)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
