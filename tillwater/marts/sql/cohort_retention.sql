WITH placed AS (
    SELECT customer_id, total_amount,
           date_trunc('month', timezone('UTC', created_at))::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM @silver_orders
    WHERE order_status <> 'CANCELLED'
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
