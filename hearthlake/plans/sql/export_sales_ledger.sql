-- Every sale with its buyer's name and its home's address.
SELECT transaction_id, sale_date, amount, name AS buyer, address
FROM sale_transactions LEFT JOIN buyers USING (buyer_id) LEFT JOIN homes USING (property_id)
