WITH months AS (
    SELECT region_name, order_month, sum(line_sales) AS net_sales
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    this_year.*,
    last_year.net_sales AS last_year_net_sales,
    this_year.net_sales - last_year.net_sales AS sales_change,
    (this_year.net_sales - last_year.net_sales) / nullif(last_year.net_sales, 0) AS sales_change_pct
FROM months this_year
LEFT JOIN months last_year
    ON last_year.region_name IS NOT DISTINCT FROM this_year.region_name
    AND last_year.order_month + INTERVAL 12 MONTH = this_year.order_month
