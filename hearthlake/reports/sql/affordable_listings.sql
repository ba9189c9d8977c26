-- Open listings of never-sold homes within each budget, and the dearest of them.
WITH offers AS (
    SELECT property_id, price, count(*) AS listing_cnt, min(listing_id) AS listing_id
    FROM homes h JOIN listings USING (property_id)
    WHERE status = 'available'
      AND NOT EXISTS (FROM sale_transactions WHERE property_id = h.property_id)
    GROUP BY ALL
),
matches AS (
    SELECT buyer_id, budget, sum(listing_cnt)::BIGINT AS match_cnt,
           max(struct_pack(price, listing_id, property_id)) AS best
    FROM buyers JOIN offers ON price <= budget
    GROUP BY ALL
)
SELECT buyer_id, budget, match_cnt, best.listing_id, best.property_id, best.price FROM matches
