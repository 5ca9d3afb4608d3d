SELECT product_id, inventory_id, quantity, reserved_quantity, reorder_level, updated_at, outcome
FROM (
    SELECT * FROM @stock_changes
    UNION ALL SELECT *, 'kept' FROM src_inventory ANTI JOIN @stock_changes USING (product_id)
)
