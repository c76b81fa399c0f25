SELECT product_id, review_count, score, place::INT AS place FROM bayesian_scores WHERE place <= 20
