WITH votes AS (
    SELECT *
    FROM src_reviews
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY product_id, customer_id ORDER BY created_at DESC, review_id DESC) = 1
)
SELECT product_id, count(*) AS review_count, avg(rating) AS avg_rating,
       count(*) FILTER (verified) AS verified_count,
       avg(rating) FILTER (verified) AS verified_avg_rating
FROM (
    SELECT *, EXISTS (
        FROM @silver_orders o
        JOIN @silver_order_items i USING (order_id)
        WHERE o.customer_id = v.customer_id AND i.product_id = v.product_id
          AND order_status IN ('DELIVERED', 'RETURNED') AND o.created_at <= v.created_at
    ) AS verified
    FROM votes v
)
GROUP BY product_id
