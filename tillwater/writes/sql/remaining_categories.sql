WITH deleted AS (
    SELECT target_id, arg_min(issued_at, write_id) AS deleted_at
    FROM @delete_outcomes d
    JOIN write_requests USING (write_id)
    WHERE d.table_name = 'categories' AND outcome = 'allowed'
    GROUP BY target_id
)
SELECT category_id, name, if(target_id IS NULL, parent_id, NULL) AS parent_id,
       coalesce(deleted_at, updated_at) AS updated_at, target_id IS NOT NULL AS detached
FROM src_categories
LEFT JOIN deleted ON target_id = parent_id
WHERE category_id NOT IN (SELECT target_id FROM deleted)
