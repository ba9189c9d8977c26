-- Each upload of sale requests, and what is written for it if none of them is bad.
WITH screened AS (
    SELECT *, (buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT buyer_id FROM buyers))
           OR (property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM homes)) AS bad
    FROM (SELECT DISTINCT * FROM change_requests WHERE kind IN ('sale', 'financed_sale'))
)
SELECT batch_id, count(*) AS request_cnt, count(*) FILTER (bad) AS bad_cnt,
       min(request_seq) FILTER (bad) AS first_bad_seq, bad_cnt = 0 AS is_committed,
       if(is_committed, request_cnt, 0) AS rows_written,
       if(is_committed, sum(amount), NULL) AS amount_written
FROM screened
GROUP BY batch_id
