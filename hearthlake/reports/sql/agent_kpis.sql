-- Agent figures over every combination of a home's listings and sales.
WITH combinations AS (
    SELECT agent_id, property_id, status, amount, sale_date
    FROM homes NATURAL LEFT JOIN sale_transactions NATURAL LEFT JOIN listings
)
SELECT agent_id,
       count(nullif(status = 'available', false)) AS active_listings,
       count(nullif(status = 'sold', false)) AS sold_listings,
       count(property_id) AS total_properties,
       sum(amount) AS total_sales_value, avg(amount) AS avg_sale_amount,
       max(sale_date) AS last_sale_date
FROM agents LEFT JOIN combinations USING (agent_id)
GROUP BY agent_id
