-- Each agent's twenty homes with the lowest ids.
SELECT * FROM homes
WHERE agent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY property_id) <= 20
