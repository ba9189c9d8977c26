-- Requests per UTC hour and kind once all have arrived.
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, kind,
       count(*) AS request_cnt, sum(amount) AS total_amount,
       min(request_seq) AS first_seq, max(request_seq) AS last_seq
FROM (SELECT DISTINCT * FROM change_requests)
GROUP BY ALL
