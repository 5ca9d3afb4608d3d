SELECT 'extract' AS step, 1 AS attempts, count(*) AS row_count FROM @order_batches
UNION ALL SELECT 'silver', 1, count(*) FROM @orders_after_extraction
UNION ALL SELECT 'gate', 1, count(*) FROM @orders_after_extraction
UNION ALL SELECT 'gold', 1, count(*) FROM @product_sales_after_extraction
