SELECT (row_number() OVER (ORDER BY total_revenue DESC, product_id))::INT AS revenue_rank, *
FROM @product_sales
QUALIFY revenue_rank <= 5
