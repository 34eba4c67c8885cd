SELECT attempt, count(*) AS tries, count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status IS NULL) AS unanswered,
       count(DISTINCT (keyword, timeframe)) FILTER (attempt = winning) AS won
FROM (
    SELECT *, min(attempt) FILTER (status = 200) OVER (PARTITION BY keyword, timeframe) AS winning
    FROM interest_responses
)
GROUP BY attempt
