SELECT 'categories' AS table_name, id AS row_id, 'Starter category ' || id AS name,
       if(id > 5, id // 2 - 2, NULL) AS parent_id
FROM range(1, 10) ids (id)
UNION ALL SELECT 'suppliers', id, 'Starter supplier ' || id, NULL FROM range(1, 4) ids (id)
