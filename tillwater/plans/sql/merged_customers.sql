SELECT *
FROM @silver_customers
JOIN (
    SELECT customer_id,
           min(CASE WHEN landed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 1
                    WHEN landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 2
                    ELSE 3 END) AS first_load
    FROM bronze_customers
    GROUP BY customer_id
) USING (customer_id)
