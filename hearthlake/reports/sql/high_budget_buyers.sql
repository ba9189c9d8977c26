-- Buyers whose budget exceeds the mean price, compared without dividing.
SELECT buyer_id, name, budget
FROM buyers
WHERE budget::DECIMAL(24, 6) * (SELECT count(price) FROM homes)
    > (SELECT sum(price::DECIMAL(24, 6)) FROM homes)
