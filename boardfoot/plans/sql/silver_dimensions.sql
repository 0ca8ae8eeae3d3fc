SELECT 'dim_product' AS dimension, product_id AS id, sku AS name, family AS category, grade, base_cost AS amount
FROM products
UNION ALL SELECT 'dim_region', region_id, region_name, NULL, NULL, price_multiplier FROM dim_region
UNION ALL SELECT 'dim_channel', channel_id, channel_name, NULL, NULL, NULL FROM dim_channel
UNION ALL SELECT 'dim_mill', mill_id, mill_name, state, NULL, yield_baseline_pct FROM dim_mill
UNION ALL SELECT 'dim_customer', customer_id, customer_name, segment, NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_calendar', date_key, strftime(date, '%Y-%m-%d'), NULL, NULL, NULL FROM dim_calendar
