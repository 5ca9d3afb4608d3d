SELECT txn_id, count(line_total) AS line_count,
       try_cast(sum(line_total) AS DECIMAL(12, 2)) AS total_amount,
       max(discount) AS discount_amount,
       try_cast(round((sum(line_total) - max(discount)) * 0.08, 2) AS DECIMAL(10, 2)) AS tax_amount,
       replace(max(input['shipping_address']), chr(10), ', ') AS shipping_address
FROM @checkout_statements
WHERE table_name IN ('orders', 'order_items')
GROUP BY txn_id
HAVING bool_and(valid) AND count(*) FILTER (table_name = 'orders') = 1 AND line_count > 0
