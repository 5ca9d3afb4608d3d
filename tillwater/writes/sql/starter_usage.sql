SELECT table_name, row_id, s.name, count(product_id) AS products
FROM @starter_rows s
LEFT JOIN @silver_products ON row_id = if(table_name = 'suppliers', supplier_id, category_id)
GROUP BY ALL
