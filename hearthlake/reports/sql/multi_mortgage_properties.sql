-- The ten properties with the most mortgages, if they have several.
WITH counted AS (SELECT property_id, count(mortgage_id) AS mortgage_cnt FROM mortgages GROUP BY ALL)
SELECT * FROM counted WHERE mortgage_cnt >= 2 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
