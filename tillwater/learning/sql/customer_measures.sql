SELECT customer_id, DATE '2025-07-01' - timezone('UTC', max(created_at))::DATE AS recency_days,
       count(*) AS order_count, sum(total_amount) AS spend
FROM @delivered_orders
GROUP BY customer_id
