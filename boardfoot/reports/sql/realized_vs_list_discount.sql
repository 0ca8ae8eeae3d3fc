SELECT
    channel_name,
    sum(list_price * qty) AS list_sales,
    sum(line_sales) FILTER (list_price IS NOT NULL) AS net_sales,
    1 - sum(line_sales) FILTER (list_price IS NOT NULL) / nullif(sum(list_price * qty), 0) AS realized_discount_pct
FROM governed_sales
GROUP BY 1
