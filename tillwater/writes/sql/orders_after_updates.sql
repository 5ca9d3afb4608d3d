SELECT * EXCLUDE (updates_applied), if(updates_applied > 0, 'updated', 'kept') AS outcome
FROM @updated_orders
