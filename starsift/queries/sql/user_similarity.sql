SELECT requester_id, user_id, common_reviews,
       if(count(*) = 1, sign(sum(own_score * score)), greatest(-1, least(1,
          sum(own_score * score) / sqrt(sum(own_score * own_score) * sum(score * score))))) AS similarity
FROM busiest_user_reviews
JOIN usable_reviews USING (product_id)
JOIN (SELECT user_id, count(*) AS common_reviews FROM co_reviews GROUP BY user_id) USING (user_id)
GROUP BY requester_id, user_id, common_reviews
HAVING sum(own_score * own_score) * sum(score * score) > 0
