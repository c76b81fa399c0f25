SELECT *
FROM trend_requests
WHERE (grain = 'year' OR grain = 'month' AND year_from IS NOT NULL)
  AND len(product_ids) > 0
  AND request_id NOT IN (
      SELECT request_id
      FROM (SELECT request_id, unnest(product_ids) AS product_id FROM trend_requests)
      ANTI JOIN usable_reviews USING (product_id))
