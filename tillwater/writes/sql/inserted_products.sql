SELECT write_id, (SELECT coalesce(max(product_id), 0) FROM bronze_products) + place AS product_id,
       input['sku'] AS sku, input['name'] AS name, input['description'] AS description,
       category_id, supplier_id, input['price']::DECIMAL(10, 2) AS price,
       input['cost_price']::DECIMAL(10, 2) AS cost_price, input['is_active']::BOOLEAN AS is_active,
       issued_at AS created_at, issued_at AS updated_at
FROM @valid_statements
WHERE table_name = 'products' AND verb = 'INSERT'
  AND category_id IN (SELECT category_id FROM src_categories)
  AND input['sku'] NOT IN (SELECT sku FROM @silver_products)
QUALIFY row_number() OVER (PARTITION BY input['sku'] ORDER BY write_id) = 1
