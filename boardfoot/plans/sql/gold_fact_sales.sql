SELECT
    order_line_id,
    order_date,
    region_name,
    channel_name,
    mill_name,
    product_family,
    grade,
    qty,
    line_sales AS net_sales,
    line_cogs AS cogs_total,
    CASE WHEN line_sales != 0 THEN (line_sales - line_cogs) / line_sales END AS gross_margin_pct,
    on_time_flag,
    product_id,
    customer_id,
    region_id,
    mill_id,
    ship_date_key,
    base_cost * qty AS std_cost
FROM sales
