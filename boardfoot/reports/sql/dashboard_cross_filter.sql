WITH judged AS (
    SELECT
        strftime(order_date, '%Y-%m') AS order_month,
        region_name,
        mill_name,
        product_family,
        channel_name,
        grade,
        strftime(order_date, '%Y-%m') = '2025-12' AS in_month,
        region_name = 'Southeast' AS in_region,
        product_family = 'OSB' AS in_family
    FROM governed_sales
)
SELECT
    filter_name,
    value,
    count(*) FILTER (
        (in_month OR filter_name = 'order_month')
        AND (in_region OR filter_name = 'region_name')
        AND (in_family OR filter_name = 'product_family')
    ) AS matching_lines
FROM judged
UNPIVOT INCLUDE NULLS (
    value FOR filter_name IN (order_month, region_name, mill_name, product_family, channel_name, grade)
)
GROUP BY filter_name, value
