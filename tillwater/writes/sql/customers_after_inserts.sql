SELECT * EXCLUDE (landed_at) FROM @silver_customers
UNION ALL
SELECT r.customer_id, input['first_name'], input['last_name'], email, input['phone'], input['city'],
       input['state'], input['country'], input['postal_code'], issued_at, issued_at, NULL
FROM @customer_registrations r
JOIN @statements USING (write_id)
WHERE outcome = 'inserted'
