SELECT *,
       (sum(gross_revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING))
           ::DECIMAL(22, 2) AS gross_revenue_7d,
       (sum(gross_revenue) OVER (ORDER BY order_date))::DECIMAL(22, 2) AS gross_revenue_to_date
FROM (
    SELECT timezone('UTC', created_at)::DATE AS order_date, count(*) AS order_count,
           count(DISTINCT customer_id) AS buyers,
           sum(total_amount)::DECIMAL(22, 2) AS gross_revenue,
           sum(discount_amount)::DECIMAL(20, 2) AS discounts, sum(tax_amount)::DECIMAL(20, 2) AS tax
    FROM @delivered_orders
    GROUP BY ALL
)
