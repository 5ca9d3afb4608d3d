SELECT coalesce(inventory_id, (SELECT coalesce(max(inventory_id), 0) FROM src_inventory) + place)
           AS inventory_id,
       product_id, input['quantity']::INT AS quantity,
       input['reserved_quantity']::INT AS reserved_quantity,
       input['reorder_level']::INT AS reorder_level, issued_at AS updated_at,
       if(i.inventory_id IS NULL, 'inserted', 'updated') AS outcome
FROM (
    SELECT *
    FROM @valid_statements
    WHERE table_name = 'inventory' AND product_id IN (SELECT product_id FROM bronze_products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY write_id DESC) = 1
)
LEFT JOIN src_inventory i USING (product_id)
