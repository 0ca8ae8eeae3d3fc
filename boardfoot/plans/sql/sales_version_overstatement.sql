WITH reported AS (
    SELECT order_month, count(*) AS lines, sum(line_sales) AS net_sales FROM governed_sales GROUP BY 1
),
corrected AS (
    SELECT date_trunc('month', c.date)::DATE AS order_month, count(*) AS lines, sum(net_price * qty) AS net_sales
    FROM new_snapshot JOIN dim_calendar c ON c.date_key = order_date_key
    WHERE c.date >= DATE '2024-01-01'
    GROUP BY 1
)
SELECT
    order_month,
    reported.lines AS reported_lines,
    reported.net_sales AS reported_net_sales,
    coalesce(corrected.lines, 0) AS current_lines,
    coalesce(corrected.net_sales, 0) AS current_net_sales,
    reported.net_sales / nullif(corrected.net_sales, 0) - 1 AS overstatement_pct
FROM reported LEFT JOIN corrected USING (order_month)
