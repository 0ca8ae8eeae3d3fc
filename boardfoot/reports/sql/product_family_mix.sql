SELECT
    product_family,
    sum(line_sales) AS net_sales,
    sum(qty)::BIGINT AS units,
    coalesce(sum(line_sales) / nullif(sum(sum(line_sales)) OVER (), 0), 0) AS sales_share,
    sum(qty) / sum(sum(qty)) OVER () AS unit_share
FROM sales
WHERE order_date >= DATE '2025-01-01'
GROUP BY product_family
