WITH sold AS (
    SELECT product_id, region_id, order_month AS ds, sum(qty) AS units
    FROM sales
    WHERE product_id IS NOT NULL AND region_id IS NOT NULL AND order_date < DATE '2026-01-01'
    GROUP BY 1, 2, 3
),
months AS (
    SELECT product_id, region_id, unnest(generate_series(min(ds), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS ds
    FROM sold
    GROUP BY 1, 2
),
history AS (
    SELECT product_id, region_id, ds, coalesce(units, 0)::DOUBLE AS y
    FROM months
    LEFT JOIN sold USING (product_id, region_id, ds)
),
levels AS (
    SELECT
        product_id, region_id,
        count(*) AS observations,
        CASE WHEN count(*) < 18 THEN avg(y) ELSE list_avg(list(y ORDER BY ds DESC)[1:12]) END AS level
    FROM history
    GROUP BY 1, 2
),
factors AS (
    SELECT
        product_id, region_id,
        month(ds) AS month_of_year,
        avg(y) / avg(avg(y)) OVER (PARTITION BY product_id, region_id) AS factor
    FROM history
    GROUP BY 1, 2, 3
)
SELECT levels.*, CASE WHEN observations < 18 THEN 1 ELSE coalesce(factor, 1) END AS seasonal, level * seasonal AS yhat
FROM levels
LEFT JOIN (SELECT * FROM factors WHERE month_of_year = 2) USING (product_id, region_id)
