SELECT product_id, if(score >= 4, 'favorable', 'critical') AS stance,
       user_id, score, review_time, helpfulness, user_mean
FROM adjusted_helpfulness
QUALIFY row_number() OVER (
    PARTITION BY product_id, stance
    ORDER BY helpfulness DESC, round(user_mean, 9) DESC, review_time DESC, user_id, score DESC) = 1
