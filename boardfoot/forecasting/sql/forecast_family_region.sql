WITH history AS (
    SELECT product_family, region_name, order_month AS ds, sum(qty)::DOUBLE AS y
    FROM sales
    WHERE product_family IS NOT NULL AND region_name IS NOT NULL AND order_date < DATE '2026-01-01'
    GROUP BY 1, 2, 3
),
levels AS (
    SELECT
        product_family, region_name,
        count(*) AS observations,
        CASE WHEN count(*) < 18 THEN avg(y) ELSE list_avg(list(y ORDER BY ds DESC)[1:12]) END AS level
    FROM history
    GROUP BY 1, 2
),
factors AS (
    SELECT
        product_family, region_name,
        month(ds) AS month_of_year,
        avg(y) / avg(avg(y)) OVER (PARTITION BY product_family, region_name) AS factor
    FROM history
    GROUP BY 1, 2, 3
)
SELECT
    product_family,
    region_name,
    make_date(2026, month_of_year, 1) AS ds,
    level * CASE WHEN observations < 18 THEN 1 ELSE coalesce(factor, 1) END AS yhat
FROM (SELECT *, unnest(range(1, 13)) AS month_of_year FROM levels)
LEFT JOIN factors USING (product_family, region_name, month_of_year)
