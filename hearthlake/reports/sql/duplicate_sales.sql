-- Sales that follow another of the same home to the same buyer within a week.
SELECT later.transaction_id,
       first(original.transaction_id ORDER BY original.sale_date, original.transaction_id)
           AS original_id,
       buyer_id, property_id, later.amount, later.sale_date
FROM sale_transactions later
JOIN sale_transactions original USING (buyer_id, property_id)
WHERE later.sale_date - original.sale_date BETWEEN 0 AND 7
GROUP BY ALL
HAVING original_id <> later.transaction_id
