-- For each home on the market, the five sales of the last year of like homes closest in area.
WITH usable AS (FROM homes WHERE area_sqft > 0)
SELECT own.property_id,
       row_number() OVER (
           PARTITION BY own.property_id
           ORDER BY abs(own.area_sqft - other.area_sqft), sale_date DESC, transaction_id
       )::INT AS comp_rank,
       transaction_id, other.property_id AS comp_property_id,
       amount * own.area_sqft / other.area_sqft AS implied_price
FROM usable own
JOIN usable other USING (neighborhood_id, bedrooms)
JOIN sale_transactions s ON s.property_id = other.property_id
WHERE own.property_id IN (SELECT property_id FROM listings WHERE status = 'available')
  AND other.property_id <> own.property_id
  AND amount > 0 AND sale_date BETWEEN DATE '2024-06-19' AND DATE '2025-06-19'
QUALIFY comp_rank <= 5
