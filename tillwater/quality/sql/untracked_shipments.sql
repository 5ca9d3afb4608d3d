SELECT * FROM src_shipping WHERE tracking_number IS NULL
