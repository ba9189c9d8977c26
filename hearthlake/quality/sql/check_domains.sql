-- Ratings and statuses outside their allowed values.
WITH offenders (table_name, column_name, row_id, bad_value) AS (
    SELECT 'neighborhoods', 'school_rating', neighborhood_id, school_rating::TEXT
    FROM neighborhoods WHERE school_rating < 1 OR school_rating > 10
    UNION ALL
    SELECT 'schools', 'rating', school_id, rating::TEXT FROM schools WHERE rating < 1 OR rating > 10
    UNION ALL
    SELECT 'listings', 'status', listing_id, status
    FROM listings WHERE status <> 'available' AND status <> 'sold'
)
SELECT *, count(*) AS row_cnt FROM offenders GROUP BY ALL
