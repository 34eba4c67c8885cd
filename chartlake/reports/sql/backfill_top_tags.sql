WITH report_days AS (SELECT DATE '2024-01-08' + n::INT AS as_of FROM range(22) days(n))
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY counted DESC, tag)::INT AS place,
       tag, counted
FROM (
    SELECT as_of, tag, count(DISTINCT id) AS counted
    FROM report_days JOIN folded_tags ON partition_dt BETWEEN as_of - 7 AND as_of
    GROUP BY as_of, tag
)
QUALIFY place <= 10
