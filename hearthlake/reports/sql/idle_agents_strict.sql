-- Agents without any available listing.
SELECT agent_id, name
FROM agents a
WHERE NOT EXISTS (
    FROM homes JOIN listings USING (property_id) WHERE agent_id = a.agent_id AND status = 'available'
)
