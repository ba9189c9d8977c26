-- The homes with three or more bedrooms.
SELECT property_id, price, address, neighborhood_id, agent_id FROM homes WHERE bedrooms >= 3
