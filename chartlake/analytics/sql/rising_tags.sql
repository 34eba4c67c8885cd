SELECT row_number() OVER (ORDER BY gain DESC, last_week, tag)::INT AS place, *
FROM (
    SELECT tag,
           count(DISTINCT id) FILTER (partition_dt BETWEEN DATE '2024-01-23' AND DATE '2024-01-29') AS this_week,
           count(DISTINCT id) FILTER (partition_dt BETWEEN DATE '2024-01-16' AND DATE '2024-01-22') AS last_week,
           this_week - last_week AS gain
    FROM folded_tags WHERE tag <> '' GROUP BY tag
)
WHERE gain > 0
QUALIFY place <= 100
