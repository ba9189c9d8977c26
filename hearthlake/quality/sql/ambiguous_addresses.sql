-- Homes whose address matches no name or several, by trying every name on every address.
SELECT property_id, count(n.neighborhood_id) AS match_cnt,
       min(n.neighborhood_id) AS lowest_id, max(n.neighborhood_id) AS highest_id
FROM homes
LEFT JOIN neighborhoods n ON like_escape(lower(address), '%' || lower(n.name) || '%', '\')
GROUP BY property_id
HAVING match_cnt <> 1
