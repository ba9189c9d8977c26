-- Agent figures with each home, listing and sale counted once.
WITH listed AS (FROM homes JOIN listings USING (property_id)),
     sold AS (FROM homes JOIN sale_transactions USING (property_id))
SELECT id AS agent_id,
       (SELECT count(*) FROM listed WHERE agent_id = id AND status = 'available') AS active_listings,
       (SELECT count(*) FROM listed WHERE agent_id = id AND status = 'sold') AS sold_listings,
       (SELECT count(*) FROM homes WHERE agent_id = id) AS total_properties,
       (SELECT sum(amount) FROM sold WHERE agent_id = id) AS total_sales_value,
       (SELECT avg(amount) FROM sold WHERE agent_id = id) AS avg_sale_amount,
       (SELECT max(sale_date) FROM sold WHERE agent_id = id) AS last_sale_date
FROM (SELECT agent_id AS id FROM agents)
