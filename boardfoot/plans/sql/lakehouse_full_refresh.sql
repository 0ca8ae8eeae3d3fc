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
),
gold (table_name, row_count, dropped_rows, net_sales, unknown_mill_rows) AS (
    SELECT
        unnest(['fact_sales', 'fact_sales_gold']),
        count(*),
        (SELECT count(*) FROM valid_lines) - count(*),
        coalesce(sum(line_sales), 0),
        count(*) FILTER (mill_name IS NULL)
    FROM sales
    UNION ALL
    SELECT 'fact_inventory', count(*), 0, NULL, count(*) - count(m.mill_id)
    FROM fact_inventory f LEFT JOIN dim_mill m ON m.mill_id = f.mill_id
    UNION ALL
    SELECT 'fact_production', count(*), 0, NULL, count(*) - count(m.mill_id)
    FROM fact_production f LEFT JOIN dim_mill m ON m.mill_id = f.mill_id
    UNION ALL
    SELECT 'fact_logistics', count(*), 0, NULL, count(*) - count(m.mill_id)
    FROM fact_logistics f LEFT JOIN dim_mill m ON m.mill_id = f.mill_id
)
SELECT
    'bronze' AS layer,
    table_name,
    row_count,
    0::BIGINT AS dropped_rows,
    CASE WHEN table_name = 'fact_sales'
        THEN (SELECT coalesce(sum(net_price * qty), 0) FROM fact_sales) END AS net_sales,
    NULL::BIGINT AS unknown_mill_rows
FROM sizes
UNION ALL
SELECT 'silver', table_name, row_count, 0, NULL, NULL
FROM sizes WHERE table_name LIKE 'dim%' AND table_name != 'dim_product'
UNION ALL
SELECT 'silver', 'dim_product', count(sku), count(*) - count(sku), NULL, NULL FROM dim_product
UNION ALL
SELECT 'silver', table_name, row_count, (SELECT count(*) FROM fact_sales) - row_count, net_sales, NULL
FROM gold WHERE table_name = 'fact_sales'
UNION ALL
SELECT 'gold', * FROM gold
