SELECT order_id, order_status, coalesce(lines, 0) AS item_count,
       coalesce(quantity, 0)::BIGINT AS units, coalesce(attempts, 0) AS payment_attempts,
       coalesce(paid, 0)::DECIMAL(22, 2) AS paid_amount, shipping_status,
       (epoch_us(paid_at) - epoch_us(created_at)) / 3.6e9 AS hours_to_pay,
       (epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9 AS hours_to_deliver
FROM @silver_orders
LEFT JOIN (
    SELECT order_id, count(*) AS lines, sum(quantity) AS quantity
    FROM @silver_order_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS attempts,
           sum(amount) FILTER (payment_status = 'COMPLETED') AS paid,
           min(payment_date) FILTER (payment_status = 'COMPLETED') AS paid_at
    FROM src_payments
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT *
    FROM src_shipping
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, shipping_id DESC) = 1
) USING (order_id)
