-- Different buyers per saved home once all favorites have arrived.
SELECT property_id, address, count(DISTINCT buyer_id) AS favorite_cnt
FROM favorites JOIN homes USING (property_id)
WHERE buyer_id IS NOT NULL
GROUP BY ALL
