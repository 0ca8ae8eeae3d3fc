SELECT * EXCLUDE (landed_at) FROM fact_sales WHERE qty > 0 AND net_price >= 0 AND cogs >= 0
