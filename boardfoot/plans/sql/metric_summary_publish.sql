SELECT
    date_trunc('year', order_date)::DATE AS order_year,
    channel_name,
    sum(line_sales) AS net_sales,
    sum(qty)::BIGINT AS units,
    sum(line_cogs) AS cogs_total,
    count(*) FILTER (on_time_flag = 1) AS on_time_count,
    count(*) AS order_lines,
    sum(line_sales) / sum(qty) AS avg_selling_price,
    CASE WHEN sum(line_sales) = 0 THEN 0 ELSE 1 - sum(line_cogs) / sum(line_sales) END AS gross_margin_pct,
    count(*) FILTER (on_time_flag = 1) / count(*) AS on_time_pct
FROM governed_sales
GROUP BY order_year, channel_name
