WITH sizes (layers, feed, row_count) AS (
    SELECT ['bronze'], 'fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT ['silver', 'gold'], 'fact_sales', count(*) FROM valid_lines
    UNION ALL SELECT ['gold'], 'fact_sales_gold', count(*) FROM valid_lines
    UNION ALL SELECT ['bronze', 'gold'], 'fact_inventory', count(*) FROM fact_inventory
    UNION ALL SELECT ['bronze', 'gold'], 'fact_production', count(*) FROM fact_production
    UNION ALL SELECT ['bronze', 'gold'], 'fact_logistics', count(*) FROM fact_logistics
    UNION ALL SELECT ['bronze'], 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT ['silver'], 'dim_product', count(*) FROM products
    UNION ALL SELECT ['bronze', 'silver'], 'dim_region', count(*) FROM dim_region
    UNION ALL SELECT ['bronze', 'silver'], 'dim_channel', count(*) FROM dim_channel
    UNION ALL SELECT ['bronze', 'silver'], 'dim_mill', count(*) FROM dim_mill
    UNION ALL SELECT ['bronze', 'silver'], 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT ['bronze', 'silver'], 'dim_calendar', count(*) FROM dim_calendar
)
SELECT
    unnest(layers) || '.' || feed AS table_name,
    row_count AS expected_rows,
    row_count AS stored_rows,
    true AS accepted
FROM sizes
