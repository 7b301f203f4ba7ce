SELECT review_id, text, label, split, product_id, product_category FROM reviews_raw
