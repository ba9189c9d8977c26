-- The outcome of each request to add a home, with the ids and neighborhood of an accepted one.
WITH decided AS (
    SELECT *, CASE
                  WHEN NOT EXISTS (FROM agents WHERE agent_id = r.agent_id) THEN 'unknown_agent'
                  WHEN neighborhood_id IS NOT NULL
                   AND neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods)
                      THEN 'unknown_neighborhood'
                  ELSE 'accepted'
              END AS outcome
    FROM (SELECT DISTINCT * FROM change_requests WHERE kind = 'add_property') r
)
SELECT request_seq, outcome,
       (SELECT coalesce(max(property_id), 0) FROM homes) + row_number() OVER turn AS property_id,
       coalesce(decided.neighborhood_id, (
           SELECT first(n.neighborhood_id ORDER BY length(n.name) DESC, n.neighborhood_id)
           FROM neighborhoods n
           WHERE like_escape(lower(address), '%' || lower(n.name) || '%', '\')
       )) AS neighborhood_id,
       (SELECT coalesce(max(listing_id), 0) FROM listings) + row_number() OVER turn AS listing_id,
       coalesce(listing_date, make_timestamp(epoch_us(requested_at))::DATE) AS listing_date
FROM decided
WHERE outcome = 'accepted'
WINDOW turn AS (ORDER BY request_seq)
UNION ALL BY NAME
SELECT request_seq, outcome FROM decided WHERE outcome <> 'accepted'
