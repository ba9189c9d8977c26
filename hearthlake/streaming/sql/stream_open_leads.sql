-- The open leads once all inspections and sales have arrived.
SELECT buyer_id, name, count(DISTINCT inspection_id) AS inspection_cnt,
       max(inspection_date) AS last_inspection
FROM buyers JOIN inspections USING (buyer_id) ANTI JOIN sale_transactions USING (buyer_id)
GROUP BY ALL
