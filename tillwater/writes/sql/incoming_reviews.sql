SELECT (SELECT coalesce(max(review_id), 0) FROM src_reviews) + place AS review_id,
       product_id, customer_id, input['rating']::SMALLINT AS rating,
       input['review_text'] AS review_text, issued_at AS created_at, issued_at AS updated_at
FROM @valid_statements
WHERE table_name = 'reviews'
