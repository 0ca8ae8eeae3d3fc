SELECT
    date_trunc('quarter', order_date)::DATE AS order_quarter,
    product_family,
    sum(line_sales) AS net_sales,
    CASE WHEN sum(line_sales) = 0 THEN 0 ELSE 1 - sum(line_cogs) / sum(line_sales) END AS gross_margin_pct,
    sum(line_sales) / nullif(sum(sum(line_sales)) OVER (PARTITION BY order_quarter), 0) AS sales_share
FROM governed_sales
GROUP BY order_quarter, product_family
