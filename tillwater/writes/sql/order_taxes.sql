SELECT order_id, total_amount, discount_amount,
       round((total_amount - discount_amount) * 0.08, 2)::DECIMAL(12, 2) AS tax_due
FROM src_orders
