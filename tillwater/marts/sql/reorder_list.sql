SELECT product_id, supplier_id, quantity::BIGINT - reserved_quantity AS available, reorder_level,
       coalesce(units, 0)::BIGINT AS units_30d,
       if(units > 0, 30 * greatest(available, 0) / units, NULL) AS days_of_cover
FROM src_inventory
JOIN @silver_products USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(quantity) AS units
    FROM @silver_order_items
    WHERE strftime(timezone('UTC', created_at), '%Y-%m') = '2025-06'
    GROUP BY product_id
) USING (product_id)
WHERE available <= reorder_level AND is_active AND deleted_at IS NULL
