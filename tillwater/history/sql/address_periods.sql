WITH versions AS (
    SELECT *, [city, state, country, postal_code] AS address
    FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY landed_at DESC) = 1
), moves AS (
    SELECT *
    FROM versions
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, (row_number() OVER customer)::INT AS period_number,
       city, state, country, postal_code, updated_at AS valid_from,
       lead(updated_at) OVER customer AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW customer AS (PARTITION BY customer_id ORDER BY updated_at)
