SELECT category, row_number() OVER (PARTITION BY category ORDER BY counted DESC, tag)::INT AS place,
       tag, counted
FROM (
    SELECT c.title AS category, tag, count(DISTINCT t.id) AS counted
    FROM folded_tags t JOIN categories c ON c.id = t.category_id AND c.day = t.partition_dt
    WHERE t.partition_dt >= DATE '2024-01-22' AND tag <> '' AND c.title IS NOT NULL
    GROUP BY c.title, tag
)
QUALIFY place <= 10
