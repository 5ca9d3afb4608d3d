SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER ())::INT
           AS spend_score
FROM (
    SELECT customer_id, max(created_at) AS last_order_at, count(*) AS order_count,
           sum(total_amount)::DECIMAL(22, 2) AS lifetime_spend
    FROM @delivered_orders
    WHERE customer_id IN (SELECT customer_id FROM @silver_customers WHERE deleted_at IS NULL)
    GROUP BY customer_id
)
