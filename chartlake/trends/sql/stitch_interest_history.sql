WITH RECURSIVE cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY tag ORDER BY as_of) AS step
    FROM dated_cells WHERE interest IS NOT NULL
),
overlap AS (
    SELECT later.tag, later.step, sum(earlier.interest) AS a,
           sum(later.interest) FILTER (earlier.interest IS NOT NULL) AS b
    FROM cells later
    LEFT JOIN cells earlier
           ON earlier.tag = later.tag AND earlier.step = later.step - 1 AND earlier.hour = later.hour
    GROUP BY later.tag, later.step
),
factors(tag, step, factor) AS (
    SELECT tag, step, 1::DOUBLE FROM overlap WHERE step = 1
    UNION ALL
    SELECT o.tag, o.step, CASE WHEN a > 0 AND b > 0 THEN factor * (a::DOUBLE / b) ELSE 1 END
    FROM factors f JOIN overlap o ON o.tag = f.tag AND o.step = f.step + 1
)
SELECT tag, hour, as_of, interest * factor AS scaled_interest
FROM cells JOIN factors USING (tag, step)
QUALIFY row_number() OVER (PARTITION BY tag, hour ORDER BY as_of DESC) = 1
