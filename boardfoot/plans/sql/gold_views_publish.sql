SELECT 'dim_product' AS view_name, 'product_id,sku,family,grade,base_cost' AS column_names, count(*) AS row_count
FROM products
UNION ALL SELECT 'dim_region', 'region_id,region_name,price_multiplier', count(*) FROM dim_region
UNION ALL SELECT 'dim_channel', 'channel_id,channel_name', count(*) FROM dim_channel
UNION ALL SELECT 'dim_mill', 'mill_id,mill_name,state,yield_baseline_pct', count(*) FROM dim_mill
UNION ALL SELECT 'dim_customer', 'customer_id,customer_name,segment', count(*) FROM dim_customer
UNION ALL SELECT 'dim_calendar', 'date_key,date,year,quarter,month,day,is_month_end', count(*) FROM dim_calendar
UNION ALL
SELECT 'forecast_series_monthly', 'ds,product_id,region_id,y', count(*)
FROM (SELECT DISTINCT date_trunc('month', order_day), product_id, region_id FROM valid_lines)
