-- Connected groups of buyers who inspected the same homes on the market.
WITH RECURSIVE visits AS (
    SELECT DISTINCT buyer_id, property_id FROM inspections
    WHERE buyer_id IS NOT NULL
      AND property_id IN (SELECT property_id FROM listings WHERE status = 'available')
),
reach (buyer_id, origin) AS (
    SELECT buyer_id, buyer_id FROM visits
    UNION
    SELECT rival.buyer_id, origin
    FROM reach
    JOIN visits own ON own.buyer_id = reach.buyer_id
    JOIN visits rival ON rival.property_id = own.property_id AND rival.buyer_id > origin
),
members AS (SELECT buyer_id, min(origin) AS group_id FROM reach GROUP BY buyer_id),
sizes AS (
    SELECT group_id, count(DISTINCT buyer_id) AS buyer_cnt, count(DISTINCT property_id) AS home_cnt
    FROM members JOIN visits USING (buyer_id)
    GROUP BY group_id
)
SELECT buyer_id, group_id, buyer_cnt, home_cnt FROM members JOIN sizes USING (group_id)
