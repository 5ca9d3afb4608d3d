SELECT (row_number() OVER (ORDER BY draw, order_id))::INT AS draw_number, order_id, draw
FROM (SELECT order_id, md5('42:' || order_id) AS draw FROM @silver_orders)
QUALIFY draw_number <= 30
