SELECT product_id FROM load_review_dump GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 20
