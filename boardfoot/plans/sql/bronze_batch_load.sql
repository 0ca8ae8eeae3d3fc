WITH sizes (table_name, row_count) AS (
    SELECT 'fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT 'fact_inventory', count(*) FROM fact_inventory
    UNION ALL SELECT 'fact_production', count(*) FROM fact_production
    UNION ALL SELECT 'fact_logistics', count(*) FROM fact_logistics
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_region', count(*) FROM dim_region
    UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
    UNION ALL SELECT 'dim_mill', count(*) FROM dim_mill
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_calendar', count(*) FROM dim_calendar
)
SELECT 1 AS run, table_name, true AS created, row_count FROM sizes WHERE table_name LIKE 'dim%'
UNION ALL
SELECT 2, table_name, table_name LIKE 'fact%', row_count FROM sizes
