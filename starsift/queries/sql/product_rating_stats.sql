SELECT product_id, review_count, avg_score FROM bayesian_scores
