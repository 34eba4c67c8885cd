SELECT id, fetch_time, view_count,
       max(view_count) OVER (
           PARTITION BY id ORDER BY fetch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS earlier_peak
FROM (
    SELECT id, fetch_time, max(view_count) AS view_count
    FROM videos WHERE fetch_time IS NOT NULL AND view_count IS NOT NULL GROUP BY id, fetch_time
)
QUALIFY view_count < earlier_peak
