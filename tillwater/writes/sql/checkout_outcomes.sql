SELECT txn_id, count(*) AS statements,
       CASE WHEN count(*) FILTER (table_name = 'orders') <> 1
              OR count(*) FILTER (table_name = 'order_items') = 0 THEN 'incomplete'
            WHEN NOT bool_and(valid) THEN 'invalid'
            WHEN bool_or(dangling) THEN 'unknown_reference'
            WHEN bool_or(taken) THEN 'duplicate'
            WHEN round((sum(line_total) - max(discount)) * 0.08, 2) < 0 THEN 'negative_tax'
            ELSE 'accepted' END AS outcome
FROM (
    SELECT *,
           table_name = 'orders' AND customer_id NOT IN (SELECT customer_id FROM bronze_customers)
           OR table_name = 'order_items'
              AND product_id NOT IN (SELECT product_id FROM bronze_products) AS dangling,
           input['transaction_reference'] IN (SELECT transaction_reference FROM src_payments)
           OR input['tracking_number'] IN (SELECT tracking_number FROM src_shipping) AS taken
    FROM @checkout_statements
)
GROUP BY txn_id
