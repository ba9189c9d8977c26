-- The two newest audit rows after the earlier years' rows were emptied out.
WITH periods AS (
    SELECT *, (sale_date < DATE '2025-01-01') IS NOT TRUE AS is_current FROM sale_transactions
),
numbered AS (SELECT *, row_number() OVER (ORDER BY is_current, transaction_id) AS id FROM periods)
SELECT id, transaction_id AS tx_id, concat('Sale recorded for property ', property_id) AS note,
       TIMESTAMP '2025-06-19' AS logged_at, count(*) OVER () AS audit_rows
FROM numbered
WHERE is_current
ORDER BY id DESC
LIMIT 2
