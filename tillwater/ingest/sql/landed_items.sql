SELECT * FROM bronze_order_items
