-- What the two agents of each requested handover hold.
WITH handovers (request_seq, leaver, heir) AS (
    SELECT DISTINCT request_seq, agent_id, new_agent_id
    FROM change_requests WHERE kind = 'reassign_agent'
),
active AS (FROM homes JOIN listings USING (property_id) WHERE status = 'available')
SELECT request_seq,
       (SELECT count(*) FROM agents WHERE agent_id = leaver) AS old_agent_rows,
       (SELECT count(*) FROM homes WHERE agent_id = heir) AS props_with_new,
       (SELECT count(*) FROM active WHERE agent_id = leaver) AS leftover_active
FROM handovers
