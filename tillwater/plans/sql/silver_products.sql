SELECT *
FROM bronze_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, landed_at DESC) = 1
