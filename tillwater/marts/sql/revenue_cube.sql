SELECT grouping(order_month, category_id, country)::INT AS rolled_up,
       order_month, category_id, country, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT s.*, coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country
    FROM @sold_lines s
    LEFT JOIN @silver_customers USING (customer_id)
)
GROUP BY CUBE (order_month, category_id, country)
HAVING count(*) > 0
