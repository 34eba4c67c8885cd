WITH pairs AS (
    SELECT DISTINCT partition_dt AS day, tag,
           (partition_dt - 6) || 'T00 ' || partition_dt || 'T23' AS timeframe
    FROM tag_queue
    WHERE item NOT IN (SELECT item FROM tag_queue WHERE tag IS NULL OR partition_dt IS NULL)
),
outcomes AS (
    SELECT pairs.day, tag, coalesce(len(points), 0) = 0 AS failed
    FROM pairs LEFT JOIN answers USING (tag, timeframe)
),
hours AS (
    SELECT day, tag, (day - 6) + to_hours(unnest(range(168))) AS hour FROM outcomes WHERE NOT failed
)
SELECT day AS as_of, tag, hour, interest, false AS failed
FROM hours LEFT JOIN answer_points USING (day, tag, hour)
UNION ALL
SELECT day, tag, NULL, NULL, true FROM outcomes WHERE failed
