WITH weeks AS (
    SELECT as_of, id, title
    FROM (SELECT DATE '2024-01-08' + n::INT AS as_of FROM range(22) days(n))
    JOIN videos ON partition_dt BETWEEN as_of - 7 AND as_of
),
leaders AS (
    SELECT as_of, id, count(*) AS counted,
           row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, id)::INT AS place
    FROM weeks GROUP BY as_of, id QUALIFY place <= 10
)
SELECT DISTINCT as_of, id, title, place, counted
FROM weeks JOIN leaders USING (as_of, id)
WHERE length(title) > 1
