SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS order_month, order_status,
       list(total_amount) AS totals
FROM @silver_orders
GROUP BY ALL
