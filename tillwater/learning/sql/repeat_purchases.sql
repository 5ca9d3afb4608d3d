SELECT customer_id,
       count(*) FILTER (created_at < TIMESTAMPTZ '2025-06-01 00:00:00+00') AS past_orders,
       bool_or(strftime(timezone('UTC', created_at), '%Y-%m') = '2025-06') AS ordered_again
FROM src_orders
GROUP BY customer_id
HAVING past_orders > 0
