SELECT *, max(row_id) OVER (PARTITION BY table_name) + 1 AS next_id
FROM (
    SELECT *, true AS inserted
    FROM @starter_rows
    WHERE table_name = 'suppliers' OR row_id NOT IN (SELECT category_id FROM src_categories)
    UNION ALL SELECT 'categories', category_id, name, parent_id, false FROM src_categories
)
