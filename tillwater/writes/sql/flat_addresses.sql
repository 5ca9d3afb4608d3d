SELECT write_id, txn_id, replace(input['shipping_address'], chr(10), ', ') AS shipping_address
FROM @checkout_statements
WHERE valid AND table_name = 'orders'
