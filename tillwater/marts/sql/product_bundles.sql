WITH contents AS (SELECT * FROM @basket_contents),
twos AS (
    SELECT order_id, a.product_id AS product_1, b.product_id AS product_2
    FROM contents a JOIN contents b USING (order_id)
    WHERE product_1 < product_2
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2) >= 5
), threes AS (
    SELECT a.*, b.product_2 AS product_3
    FROM twos a JOIN twos b ON a.order_id = b.order_id AND a.product_2 = b.product_1
    QUALIFY count(*) OVER (PARTITION BY a.product_1, a.product_2, product_3) >= 5
), bundles AS (
    SELECT *, NULL::BIGINT AS product_4, 3 AS bundle_size FROM threes
    UNION ALL
    SELECT a.*, b.product_2, 4
    FROM threes a JOIN twos b ON a.order_id = b.order_id AND a.product_3 = b.product_1
)
SELECT * EXCLUDE (order_id), count(*) AS order_count
FROM bundles
GROUP BY ALL
HAVING order_count >= 5
