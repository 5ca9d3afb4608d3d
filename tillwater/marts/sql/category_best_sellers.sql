SELECT order_month, category_id,
       (row_number() OVER (category ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
       product_id, revenue, (sum(revenue) OVER category)::DECIMAL(20, 2) AS category_revenue
FROM (
    SELECT order_month, category_id, product_id, sum(total_price)::DECIMAL(20, 2) AS revenue
    FROM @sold_lines
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY order_month, category_id)
QUALIFY revenue_rank <= 5
