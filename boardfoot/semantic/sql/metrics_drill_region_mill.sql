WITH levels AS (
    SELECT
        depth,
        CASE WHEN depth >= 1 THEN region_name END AS region_name,
        CASE WHEN depth = 2 THEN mill_name END AS mill_name,
        sum(line_sales) AS net_sales,
        sum(qty)::BIGINT AS units,
        sum(line_cogs) AS cogs_total,
        count(*) FILTER (on_time_flag = 1) AS on_time_count,
        count(*) AS order_lines,
        sum(line_sales) / sum(qty) AS avg_selling_price,
        CASE WHEN sum(line_sales) = 0 THEN 0 ELSE 1 - sum(line_cogs) / sum(line_sales) END AS gross_margin_pct,
        count(*) FILTER (on_time_flag = 1) / count(*) AS on_time_pct
    FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM governed_sales)
    GROUP BY 1, 2, 3
)
SELECT child.*, child.net_sales / nullif(parent.net_sales, 0) AS share_of_parent
FROM levels child
LEFT JOIN levels parent
    ON parent.depth = child.depth - 1
    AND (parent.depth = 0 OR parent.region_name IS NOT DISTINCT FROM child.region_name)
