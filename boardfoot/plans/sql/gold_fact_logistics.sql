SELECT date_key, mill_name, product_id, carrier, lead_time_days, ship_cost_usd
FROM fact_logistics
LEFT JOIN dim_mill USING (mill_id)
