WITH RECURSIVE walk (category_id, path) AS (
    SELECT category_id, [category_id] FROM src_categories
    UNION ALL
    SELECT walk.category_id, list_append(path, parent.category_id)
    FROM walk
    JOIN src_categories here ON here.category_id = path[-1]
    JOIN src_categories parent ON parent.category_id = here.parent_id
    WHERE NOT list_contains(path, parent.category_id)
)
SELECT walk.category_id, a.category_id AS ancestor_id, (len(path) - 1)::INT AS distance,
       name AS ancestor_name, parent_id IS NULL AS is_root
FROM walk
JOIN src_categories a ON a.category_id = path[-1]
