WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY net_sales DESC, mill_name NULLS LAST)::INT AS position
    FROM (SELECT mill_name, round(sum(line_sales::DECIMAL(38, 6)), 2)::DOUBLE AS net_sales FROM sales GROUP BY 1)
)
SELECT position, mill_name, net_sales, coalesce(net_sales / nullif(sum(net_sales) OVER (), 0), 0) AS share
FROM ranked
WHERE position <= 20
