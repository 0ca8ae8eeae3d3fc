WITH prices AS (
    SELECT sku, avg(DISTINCT list_price_usd) AS price FROM price_list GROUP BY sku
)
SELECT
    region_name,
    count(*) AS order_lines,
    count(price) AS priced_lines,
    sum(line_sales) AS realized_sales,
    avg(price) AS avg_list_price,
    CASE WHEN avg(price) = 0 THEN 0 ELSE 1 - sum(line_sales) / sum(qty) / avg(price) END AS avg_discount_pct
FROM governed_sales
LEFT JOIN prices USING (sku)
GROUP BY 1
