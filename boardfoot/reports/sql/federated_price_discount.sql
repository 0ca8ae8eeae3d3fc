WITH prices AS (
    SELECT sku, avg(DISTINCT list_price_usd) AS price FROM price_list GROUP BY sku
)
SELECT
    region_name,
    product_family,
    sum(line_sales) AS realized_sales,
    avg(price) AS avg_list_price,
    CASE WHEN avg(price) = 0 THEN 0 ELSE 1 - sum(line_sales) / sum(qty) / avg(price) END AS avg_discount_pct
FROM sales s
LEFT JOIN prices p ON p.sku = s.product_family || '-' || printf('%04d', s.product_id)
GROUP BY 1, 2
