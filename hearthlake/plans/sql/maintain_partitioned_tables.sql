-- The rows that enter and leave each partition as listings are purged and homes sold and deleted.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY request_seq)
              + (SELECT coalesce(max(transaction_id), 0) FROM sale_transactions) AS id
    FROM (SELECT DISTINCT * FROM change_requests WHERE kind = 'sale')
),
recorded AS (
    SELECT id, property_id, make_timestamp(epoch_us(requested_at))::DATE AS sale_date
    FROM numbered
    WHERE (buyer_id IS NULL OR buyer_id IN (SELECT buyer_id FROM buyers))
      AND (property_id IS NULL OR property_id IN (SELECT property_id FROM homes))
      AND id NOT IN (SELECT mortgage_id FROM mortgages)
),
deleted AS (
    SELECT property_id FROM change_requests JOIN homes USING (property_id)
    WHERE kind = 'delete_property'
),
stages(stage) AS (VALUES (0), (1), (2), (3)),
undeleted AS (
    SELECT stage, 'listings' AS table_name, listing_id AS id, property_id,
           if(stage >= 2 AND property_id IN (SELECT property_id FROM recorded), 'sold', status) AS value
    FROM stages, listings
    WHERE (stage >= 1 AND status = 'sold' AND listing_date < DATE '2023-12-19') IS NOT TRUE
    UNION ALL
    SELECT stage, 'sale_transactions', transaction_id, property_id, strftime(sale_date, '%Y-%m')
    FROM stages, sale_transactions
    UNION ALL
    SELECT stage, 'sale_transactions', id, property_id, strftime(sale_date, '%Y-%m')
    FROM stages, recorded
    WHERE stage >= 2
),
compared AS (
    SELECT stage + lag AS stage, table_name, value, id, max(lag) = 1 AS was, min(lag) = 0 AS stays
    FROM undeleted, (VALUES (0), (1)) lags(lag)
    WHERE (stage = 3 AND property_id IN (FROM deleted)) IS NOT TRUE
    GROUP BY ALL
)
SELECT stage, table_name, value AS partition_value, count(*) FILTER (stays) AS row_cnt,
       count(*) FILTER (NOT was) AS rows_in, count(*) FILTER (NOT stays) AS rows_out,
       bool_or(was <> stays) AS files_changed
FROM compared
WHERE stage <= 3
GROUP BY ALL
