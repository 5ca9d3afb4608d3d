WITH RECURSIVE contacts (customer_id, contact) AS (
    SELECT customer_id, 'email ' || translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM @silver_customers
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM @silver_customers
    WHERE regexp_matches(phone, '[1-9]')
), reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM bronze_customers
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached
    JOIN contacts near ON near.customer_id = other_id
    JOIN contacts far USING (contact)
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
