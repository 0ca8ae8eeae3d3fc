WITH history AS (
    SELECT * FROM demand WHERE ds < DATE '2025-10-01'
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
),
tested AS (
    SELECT
        region_id,
        ds,
        y,
        coalesce(level * CASE WHEN observations < 18 THEN 1 ELSE coalesce(factor, 1) END, 0) AS yhat
    FROM (SELECT *, month(ds) AS month_of_year FROM demand WHERE ds BETWEEN DATE '2025-10-01' AND DATE '2025-12-01')
    LEFT JOIN levels USING (product_id, region_id)
    LEFT JOIN factors USING (product_id, region_id, month_of_year)
)
SELECT
    region_id,
    ds,
    count(*) AS points,
    sum(y)::BIGINT AS actual_units,
    sum(yhat) AS forecast_units,
    sum(abs(y - yhat)) / sum(y) AS wape,
    avg(abs(y - yhat) / y) AS mape
FROM tested
GROUP BY 1, 2
