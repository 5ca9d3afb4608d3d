-- One row per statement and declared input.
WITH texts AS (
    SELECT write_id, i.*, list_filter(params, lambda p: p.col = column_name)[1] AS entry,
           CASE WHEN column_name = 'order_id' THEN order_id::VARCHAR
                WHEN column_name = 'customer_id' THEN customer_id::VARCHAR
                WHEN column_name = 'product_id' THEN product_id::VARCHAR
                WHEN column_name = 'category_id' THEN category_id::VARCHAR
                WHEN column_name = 'supplier_id' THEN supplier_id::VARCHAR
                WHEN entry IS NULL THEN fallback
                ELSE entry['val'] END AS text,
           regexp_replace(text, '^ +| +$', '', 'g') AS bare
    FROM (SELECT DISTINCT * FROM write_requests)
    JOIN @declared_inputs i USING (table_name, verb)
), typed AS (
    SELECT *,
           CASE WHEN text IS NULL THEN NULL
                WHEN type = 'text' THEN if(length(text) > high, 'too_long', NULL)
                WHEN type LIKE '%int' AND NOT regexp_full_match(bare, '-?[0-9]+')
                  OR type = 'money' AND NOT regexp_full_match(bare, '-?[0-9]+([.][0-9]+)?')
                  OR type = 'boolean' AND bare NOT IN ('true', 'false')
                  OR type = 'time' AND (
                      bare LIKE '0000%' OR length(bare) <> 19
                      OR bare IS DISTINCT FROM try_cast(bare AS TIMESTAMP)::VARCHAR)
                    THEN 'malformed'
                WHEN type = 'int' AND try_cast(bare AS INT) IS NULL
                  OR type = 'smallint' AND try_cast(bare AS SMALLINT) IS NULL
                  OR type = 'money'
                     AND NOT coalesce(abs(try_cast(bare AS DECIMAL(30, 2))) < 100000000, false)
                    THEN 'overflow' END AS problem
    FROM texts
), codes (column_name, allowed) AS (
    VALUES ('order_status', 'PENDING PROCESSING SHIPPED DELIVERED CANCELLED RETURNED'),
           ('payment_method', 'CREDIT_CARD DEBIT_CARD PAYPAL BANK_TRANSFER GIFT_CARD'),
           ('payment_status', 'PENDING COMPLETED FAILED REFUNDED'),
           ('shipping_status', 'PREPARING IN_TRANSIT OUT_FOR_DELIVERY DELIVERED FAILED')
)
SELECT write_id, table_name, verb, column_name, required, text, problem,
       if(low IS NOT NULL AND problem IS NULL, bare, NULL)::DECIMAL(30, 2) AS number,
       if(text IS NULL, NOT required,
          problem IS NULL
          AND coalesce(number >= low, true) AND coalesce(number <= high, true)
          AND coalesce(list_contains(string_split(allowed, ' '), text), true)) AS valid,
       CASE WHEN type = 'text' THEN text WHEN problem IS NULL THEN bare END AS value
FROM typed
LEFT JOIN codes USING (column_name)
