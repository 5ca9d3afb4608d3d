SELECT * FROM src_reviews WHERE rating BETWEEN 1 AND 5 AND trim(review_text, ' ') <> ''
