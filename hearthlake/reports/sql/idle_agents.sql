-- Agents without homes, or with a home that has no available listing.
SELECT agent_id, name
FROM agents a
WHERE NOT EXISTS (FROM homes WHERE agent_id = a.agent_id)
   OR EXISTS (
       FROM homes h
       WHERE agent_id = a.agent_id
         AND NOT EXISTS (FROM listings WHERE property_id = h.property_id AND status = 'available')
   )
