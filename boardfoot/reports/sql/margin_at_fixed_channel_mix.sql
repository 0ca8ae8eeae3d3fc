WITH compared AS (
    SELECT * FROM governed_sales WHERE product_family IN ('OSB', 'Plywood')
),
weights AS (
    SELECT channel_name, sum(line_sales) AS weight FROM compared GROUP BY 1
),
channels AS (
    SELECT region_name, product_family, channel_name, sum(line_sales) AS revenue, sum(line_cogs) AS cost
    FROM compared
    GROUP BY 1, 2, 3
)
SELECT
    region_name,
    product_family,
    sum(revenue) AS net_sales,
    coalesce(1 - sum(cost) / nullif(sum(revenue), 0), 0) AS gross_margin_pct,
    sum(weight * coalesce(1 - cost / nullif(revenue, 0), 0)) / nullif(sum(weight), 0) AS standard_margin_pct
FROM channels c
JOIN weights w ON w.channel_name IS NOT DISTINCT FROM c.channel_name
GROUP BY 1, 2
