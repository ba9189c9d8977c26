-- The homes after the latest usable feed record of each is merged in.
WITH lines AS (
    SELECT DISTINCT request_seq, csv_line, '("(?:[^"]|"")*"|[^,"\r\n]*),' AS field
    FROM change_requests WHERE kind = 'import_property'
),
split AS (
    SELECT request_seq,
           CASE WHEN regexp_full_match(csv_line || ',', repeat(field, 7)) THEN [
               if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
               FOR raw IN regexp_extract_all(csv_line || ',', field, 1)
           ] END AS f,
           ' *[+-]?[0-9]+ *' AS whole, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS real
    FROM lines
),
typed AS (
    SELECT request_seq, f,
           if(regexp_full_match(f[1], whole), try_cast(f[1] AS BIGINT), NULL) AS property_id,
           f[2] AS address,
           if(regexp_full_match(f[3], real), try_cast(f[3] AS DOUBLE), NULL) AS price,
           if(regexp_full_match(f[4], whole), try_cast(f[4] AS INT), NULL) AS bedrooms,
           if(regexp_full_match(f[5], whole), try_cast(f[5] AS INT), NULL) AS bathrooms,
           if(regexp_full_match(f[6], real), try_cast(f[6] AS DOUBLE), NULL) AS area_sqft,
           if(regexp_full_match(f[7], whole), try_cast(f[7] AS BIGINT), NULL) AS agent_id,
           CASE
               WHEN f IS NULL THEN 'malformed'
               WHEN isinf(price) OR isinf(area_sqft) OR list_count(f) > list_count(
                   [property_id, length(address), price, bedrooms, bathrooms, area_sqft, agent_id]
               ) THEN 'bad_number'
               WHEN property_id IS NULL THEN 'null_id'
           END AS error
    FROM split
),
winners AS (
    SELECT * EXCLUDE (request_seq, error, f) FROM typed
    WHERE error IS NULL AND (agent_id IS NULL OR agent_id IN (SELECT agent_id FROM agents))
    QUALIFY request_seq = max(request_seq) OVER (PARTITION BY property_id)
)
SELECT w.*, neighborhood_id, if(h.property_id IS NULL, 'inserted', 'updated') AS merge_action
FROM winners w LEFT JOIN homes h ON h.property_id = w.property_id
UNION ALL
SELECT *, 'kept' FROM homes ANTI JOIN winners USING (property_id)
