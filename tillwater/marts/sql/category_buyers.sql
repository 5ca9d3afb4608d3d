SELECT category_id, coalesce(strftime(order_month, '%Y-%m'), 'all') AS period,
       count(*) AS item_count, count(DISTINCT customer_id) AS buyers
FROM @sold_lines
GROUP BY category_id, ROLLUP (order_month)
