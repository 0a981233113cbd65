-- The last count of each depot and article, where the second batch beats the first.
SELECT depot_no::VARCHAR AS depot_no, article_no::VARCHAR AS article_no, count_id::VARCHAR AS count_id,
       quantity::VARCHAR AS quantity, unit_cost::VARCHAR AS unit_cost, counted_at::VARCHAR AS counted_at
FROM stock_counts s
WHERE s.depot_no IS NOT NULL AND s.article_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.depot_no, s.article_no
    ORDER BY coalesce(s.counted_at >= TIMESTAMP '2025-04-01', true) DESC, s.count_id DESC
) = 1
