WITH missing (dimension, column_name, key_value, net_sales) AS (
    SELECT 'dim_calendar', 'order_date_key', order_date_key, net_price * qty
    FROM valid_lines WHERE order_date_key NOT IN (SELECT date_key FROM dim_calendar)
    UNION ALL SELECT 'dim_calendar', 'ship_date_key', ship_date_key, net_price * qty
    FROM valid_lines WHERE ship_date_key NOT IN (SELECT date_key FROM dim_calendar)
    UNION ALL SELECT 'dim_product', 'product_id', product_id, net_price * qty
    FROM valid_lines WHERE product_id NOT IN (SELECT product_id FROM products)
    UNION ALL SELECT 'dim_region', 'region_id', region_id, net_price * qty
    FROM valid_lines WHERE region_id NOT IN (SELECT region_id FROM dim_region)
    UNION ALL SELECT 'dim_channel', 'channel_id', channel_id, net_price * qty
    FROM valid_lines WHERE channel_id NOT IN (SELECT channel_id FROM dim_channel)
    UNION ALL SELECT 'dim_mill', 'mill_id', mill_id, net_price * qty
    FROM valid_lines WHERE mill_id NOT IN (SELECT mill_id FROM dim_mill)
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id, net_price * qty
    FROM valid_lines WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
)
SELECT dimension, column_name, key_value, count(*) AS order_lines, sum(net_sales) AS net_sales
FROM missing
WHERE key_value IS NOT NULL
GROUP BY dimension, column_name, key_value
