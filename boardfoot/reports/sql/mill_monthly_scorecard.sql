WITH events AS (
    SELECT order_date_key AS date_key, mill_id, qty, net_price FROM valid_lines
    UNION ALL BY NAME SELECT date_key, mill_id, qty_produced FROM fact_production
    UNION ALL BY NAME SELECT date_key, mill_id, qty_on_hand FROM fact_inventory
    UNION ALL BY NAME SELECT date_key, mill_id, ship_cost_usd, lead_time_days FROM fact_logistics
)
SELECT
    mill_name,
    date_trunc('month', date)::DATE AS month_start,
    sum(qty)::BIGINT AS units_sold,
    sum(net_price * qty) AS net_sales,
    sum(qty_produced)::BIGINT AS units_produced,
    sum(qty_on_hand) / count(DISTINCT date) FILTER (qty_on_hand IS NOT NULL) AS avg_daily_stock,
    sum(ship_cost_usd) AS ship_cost_usd,
    avg(lead_time_days) AS avg_lead_time_days
FROM events
JOIN dim_calendar USING (date_key)
LEFT JOIN dim_mill USING (mill_id)
GROUP BY 1, 2
