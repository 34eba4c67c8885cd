SELECT partition_dt, r.tag,
       CASE WHEN len(points) > 0 THEN 'ok'
            WHEN a.attempt IS NOT NULL THEN 'empty'
            WHEN EXISTS (
                SELECT 1 FROM interest_responses t
                WHERE t.keyword = r.tag AND t.timeframe = r.timeframe AND t.attempt <= 6
            ) THEN 'failed'
            ELSE 'unanswered' END AS outcome,
       a.attempt, coalesce(len(points), 0)::INT AS n_points,
       list_max(list_transform(points, lambda point: point.interest)) AS peak
FROM requests r LEFT JOIN answers a ON a.tag = r.tag AND a.timeframe = r.timeframe
