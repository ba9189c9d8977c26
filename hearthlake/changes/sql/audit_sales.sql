-- One numbered audit row per sale.
SELECT row_number() OVER (ORDER BY transaction_id) AS id, transaction_id AS tx_id,
       concat('Sale recorded for property ', property_id) AS note,
       TIMESTAMP '2025-06-19' AS logged_at
FROM sale_transactions
