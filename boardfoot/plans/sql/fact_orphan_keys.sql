WITH known (column_name, value) AS (
    SELECT unnest(['order_date_key', 'ship_date_key', 'date_key']), date_key FROM dim_calendar
    UNION SELECT 'product_id', product_id FROM products
    UNION SELECT 'region_id', region_id FROM dim_region
    UNION SELECT 'channel_id', channel_id FROM dim_channel
    UNION SELECT 'mill_id', mill_id FROM dim_mill
    UNION SELECT 'customer_id', customer_id FROM dim_customer
),
used AS (
    SELECT 'fact_sales' AS table_name, column_name, value, true AS is_row
    FROM fact_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_date_key, ship_date_key, product_id, region_id, channel_id, mill_id, customer_id
    ))
    UNION ALL
    SELECT 'fact_inventory', column_name, value, true
    FROM fact_inventory UNPIVOT INCLUDE NULLS (value FOR column_name IN (date_key, mill_id, product_id))
    UNION ALL
    SELECT 'fact_production', column_name, value, true
    FROM fact_production UNPIVOT INCLUDE NULLS (value FOR column_name IN (date_key, mill_id, product_id))
    UNION ALL
    SELECT 'fact_logistics', column_name, value, true
    FROM fact_logistics UNPIVOT INCLUDE NULLS (value FOR column_name IN (date_key, mill_id, product_id))
),
checks (table_name, column_name) AS (
    SELECT 'fact_sales', unnest([
        'order_date_key', 'ship_date_key', 'product_id', 'region_id', 'channel_id', 'mill_id', 'customer_id'
    ])
    UNION ALL
    SELECT name, unnest(['date_key', 'mill_id', 'product_id'])
    FROM (VALUES ('fact_inventory'), ('fact_production'), ('fact_logistics')) t (name)
)
SELECT
    c.table_name,
    c.column_name,
    count(is_row) AS row_count,
    count(is_row) - count(u.value) AS null_rows,
    count(u.value) - count(k.value) AS orphan_rows,
    count(DISTINCT u.value) FILTER (k.value IS NULL) AS orphan_keys
FROM checks c
LEFT JOIN used u ON u.table_name = c.table_name AND u.column_name = c.column_name
LEFT JOIN known k ON k.column_name = u.column_name AND k.value = u.value
GROUP BY c.table_name, c.column_name
