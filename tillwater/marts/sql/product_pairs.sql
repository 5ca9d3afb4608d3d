WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM @basket_contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS a_orders, b.baskets AS b_orders, pair_orders / a_orders AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM contents) / (a_orders * b_orders) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a_orders, b_orders
HAVING pair_orders >= 3
