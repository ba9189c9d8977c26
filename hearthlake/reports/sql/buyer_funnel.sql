-- Pairs of a buyer and a home at each stage of a purchase, per neighborhood.
WITH pairs (buyer, home) AS (
    SELECT buyer_id, property_id FROM favorites
    UNION SELECT buyer_id, property_id FROM inspections
    UNION SELECT buyer_id, property_id FROM sale_transactions
),
stages AS (
    SELECT home,
           EXISTS (FROM favorites WHERE buyer_id = buyer AND property_id = home) AS saved,
           EXISTS (FROM inspections WHERE buyer_id = buyer AND property_id = home) AS inspected,
           EXISTS (FROM sale_transactions WHERE buyer_id = buyer AND property_id = home) AS bought,
           EXISTS (
               FROM sale_transactions JOIN inspections USING (buyer_id, property_id)
               WHERE buyer_id = buyer AND property_id = home AND sale_date >= inspection_date
           ) AS converted
    FROM pairs
    WHERE buyer IS NOT NULL
)
SELECT neighborhood_id,
       count(*) FILTER (saved) AS saved_cnt,
       count(*) FILTER (inspected) AS inspected_cnt,
       count(*) FILTER (saved AND inspected) AS saved_inspected_cnt,
       count(*) FILTER (bought) AS bought_cnt,
       count(*) FILTER (converted) AS converted_cnt
FROM stages JOIN homes ON property_id = home
GROUP BY neighborhood_id
