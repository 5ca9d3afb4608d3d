SELECT (SELECT coalesce(max(inventory_id), 0) FROM src_inventory)
           + row_number() OVER (ORDER BY product_id) AS inventory_id,
       product_id, 0 AS quantity, 0 AS reserved_quantity, 10 AS reorder_level,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM @silver_products
ANTI JOIN src_inventory USING (product_id)
