SELECT avg(score) AS global_mean FROM usable_reviews
