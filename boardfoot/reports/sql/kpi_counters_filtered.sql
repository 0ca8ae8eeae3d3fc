SELECT
    sum(line_sales) AS net_sales,
    sum(qty)::BIGINT AS units,
    sum(line_sales) / sum(qty) AS avg_selling_price,
    CASE WHEN sum(line_sales) = 0 THEN 0 ELSE 1 - sum(line_cogs) / sum(line_sales) END AS gross_margin_pct,
    CASE WHEN count(*) = 0 THEN 0 ELSE count(*) FILTER (on_time_flag = 1) / count(*) END AS on_time_pct
FROM sales
WHERE order_date >= DATE '2025-01-01'
    AND region_name = 'Southeast'
    AND product_family = 'OSB'
    AND channel_name IN ('Contract', 'Wholesale')
    AND mill_name IN ('Aldermoss', 'Cedarfen', 'Elkspindle')
