WITH counters AS (
    SELECT
        sum(line_sales) AS net_sales,
        sum(qty)::DOUBLE AS units,
        sum(line_sales) / sum(qty) AS avg_selling_price,
        CASE WHEN sum(line_sales) = 0 THEN 0 ELSE 1 - sum(line_cogs) / sum(line_sales) END AS gross_margin_pct,
        CASE WHEN count(*) = 0 THEN 0 ELSE count(*) FILTER (on_time_flag = 1) / count(*) END AS on_time_pct
    FROM governed_sales
)
SELECT 'kpi' AS tile, label, value
FROM counters
UNPIVOT INCLUDE NULLS (value FOR label IN (net_sales, units, avg_selling_price, gross_margin_pct, on_time_pct))
UNION ALL
SELECT 'sales_by_month', strftime(order_date, '%Y-%m'), sum(line_sales) FROM governed_sales GROUP BY 2
UNION ALL
SELECT 'sales_by_family', product_family, sum(line_sales) FROM governed_sales GROUP BY 2
UNION ALL
SELECT 'on_time_by_region', region_name, count(*) FILTER (on_time_flag = 1) / count(*)
FROM governed_sales GROUP BY 2
UNION ALL
(SELECT 'sales_by_mill', mill_name, sum(line_sales) FROM sales GROUP BY 2 ORDER BY 2 DESC NULLS LAST LIMIT 20)
UNION ALL
SELECT tile, carrier, value
FROM lead_times
UNPIVOT INCLUDE NULLS (value FOR tile IN (lead_min, lead_q1, lead_median, lead_q3, lead_max))
