SELECT ancestor_id AS category_id, ancestor_name AS name,
       count(DISTINCT a.category_id) AS subtree_categories,
       coalesce(sum(total_price) FILTER (distance = 0), 0)::DECIMAL(20, 2) AS own_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS subtree_units,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS subtree_revenue
FROM @category_ancestors a
LEFT JOIN @sold_lines USING (category_id)
GROUP BY ancestor_id, ancestor_name
