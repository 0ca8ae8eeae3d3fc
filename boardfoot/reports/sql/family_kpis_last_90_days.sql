SELECT
    product_family,
    sum(line_sales) AS net_sales,
    sum(qty)::BIGINT AS units,
    sum(line_sales) / sum(qty) AS avg_selling_price,
    CASE WHEN sum(line_sales) = 0 THEN 0 ELSE 1 - sum(line_cogs) / sum(line_sales) END AS gross_margin_pct,
    row_number() OVER (
        ORDER BY round(sum(line_sales::DECIMAL(38, 6)), 2) DESC, product_family NULLS LAST
    )::INT AS position
FROM sales
WHERE order_date >= DATE '2025-10-03'
GROUP BY product_family
