SELECT
    mill_name,
    carrier,
    count(*) AS shipments,
    avg(lead_time_days) AS avg_lead_time_days,
    sum(ship_cost_usd) AS total_ship_cost_usd,
    avg(ship_cost_usd) AS avg_ship_cost_usd
FROM fact_logistics
LEFT JOIN dim_mill USING (mill_id)
GROUP BY 1, 2
