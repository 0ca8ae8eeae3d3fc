SELECT column_name, value, count(*) AS order_lines
FROM (SELECT * REPLACE (strftime(order_month, '%Y-%m') AS order_month) FROM sales)
UNPIVOT (value FOR column_name IN (product_family, region_name, mill_name, channel_name, order_month))
GROUP BY column_name, value
