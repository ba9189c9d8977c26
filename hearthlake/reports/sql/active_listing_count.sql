-- Available listings per home.
WITH counted AS (
    SELECT property_id,
           (SELECT count(*) FROM listings WHERE property_id = h.property_id AND status = 'available')
               AS active_cnt
    FROM homes h
)
SELECT *, active_cnt > 1 AS breaks_rule FROM counted
