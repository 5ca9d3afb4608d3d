SELECT write_id, email, outcome,
       if(outcome = 'inserted',
          (SELECT coalesce(max(customer_id), 0) FROM bronze_customers)
              + write_id - (SELECT min(write_id) FROM write_requests) + 1,
          NULL) AS customer_id
FROM (
    SELECT write_id, input['email'] AS email,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN input['email'] IN (SELECT email FROM @silver_customers) THEN 'exists'
                WHEN write_id > min(write_id) OVER (PARTITION BY valid, input['email'])
                    THEN 'repeat'
                ELSE 'inserted' END AS outcome
    FROM @statements
    WHERE table_name = 'customers' AND verb = 'INSERT'
)
