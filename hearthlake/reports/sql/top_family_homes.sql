-- The ten dearest homes with three or more bedrooms, good schools and an agent.
WITH good AS (SELECT neighborhood_id, name AS neighborhood FROM neighborhoods WHERE school_rating >= 8),
     family_sized AS (SELECT * FROM homes WHERE bedrooms >= 3)
SELECT property_id, address, price, neighborhood, agents.name AS agent
FROM family_sized
JOIN good ON good.neighborhood_id = family_sized.neighborhood_id
JOIN agents ON agents.agent_id = family_sized.agent_id
QUALIFY row_number() OVER (ORDER BY price DESC NULLS FIRST, property_id) <= 10
