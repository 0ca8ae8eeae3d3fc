WITH keys (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'dim_product', product_id::VARCHAR, count(*), count(DISTINCT t) FROM dim_product t GROUP BY product_id
    UNION ALL
    SELECT 'dim_region', region_id::VARCHAR, count(*), count(DISTINCT t) FROM dim_region t GROUP BY region_id
    UNION ALL
    SELECT 'dim_channel', channel_id::VARCHAR, count(*), count(DISTINCT t) FROM dim_channel t GROUP BY channel_id
    UNION ALL
    SELECT 'dim_mill', mill_id::VARCHAR, count(*), count(DISTINCT t) FROM dim_mill t GROUP BY mill_id
    UNION ALL
    SELECT 'dim_customer', customer_id::VARCHAR, count(*), count(DISTINCT t) FROM dim_customer t GROUP BY customer_id
    UNION ALL
    SELECT 'dim_calendar', date_key::VARCHAR, count(*), count(DISTINCT t) FROM dim_calendar t GROUP BY date_key
    UNION ALL
    SELECT 'price_list', sku::VARCHAR, count(*), count(DISTINCT t) FROM price_list t GROUP BY sku
)
SELECT * FROM keys WHERE key_value IS NOT NULL AND row_count > 1
