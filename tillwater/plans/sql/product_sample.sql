SELECT (row_number() OVER (ORDER BY draw, product_id))::INT AS draw_number, product_id, sku, draw
FROM (SELECT *, md5('42:' || product_id) AS draw FROM @silver_products)
QUALIFY draw_number <= 30
