-- Agencies ranked by the exact value of their homes' sales.
WITH sold AS (FROM homes JOIN sale_transactions USING (property_id)),
active AS (FROM homes JOIN listings USING (property_id) WHERE status = 'available'),
per_agent AS (
    SELECT agency_name, agent_id,
           NOT EXISTS (FROM active WHERE agent_id = a.agent_id) AS idle,
           (SELECT count(*) FROM homes WHERE agent_id = a.agent_id) AS home_cnt,
           (SELECT count(*) FROM sold WHERE agent_id = a.agent_id) AS sale_cnt,
           coalesce((SELECT sum(amount::DECIMAL(24, 6)) FROM sold WHERE agent_id = a.agent_id), 0)
               AS revenue
    FROM agents a
)
SELECT agency_name, count(*) AS agent_cnt, count(*) FILTER (idle) AS idle_agent_cnt,
       sum(home_cnt)::BIGINT AS home_cnt, sum(sale_cnt)::BIGINT AS sale_cnt,
       sum(revenue)::DOUBLE AS total_sales_value,
       first(agent_id ORDER BY revenue DESC, agent_id) AS top_agent_id,
       rank() OVER (ORDER BY sum(revenue) DESC) AS sales_rank
FROM per_agent
GROUP BY agency_name
