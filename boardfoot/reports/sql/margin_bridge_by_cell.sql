WITH cells AS (
    SELECT
        product_family,
        region_name,
        coalesce(sum(qty) FILTER (year(order_date) = 2024), 0)::DOUBLE AS q0,
        coalesce(sum(qty) FILTER (year(order_date) = 2025), 0)::DOUBLE AS q1,
        coalesce(sum(line_sales) FILTER (year(order_date) = 2024), 0)::DOUBLE AS s0,
        coalesce(sum(line_sales) FILTER (year(order_date) = 2025), 0)::DOUBLE AS s1,
        coalesce(sum(line_cogs) FILTER (year(order_date) = 2024), 0)::DOUBLE AS c0,
        coalesce(sum(line_cogs) FILTER (year(order_date) = 2025), 0)::DOUBLE AS c1,
        coalesce(sum(standard_cost) FILTER (year(order_date) = 2024), 0)::DOUBLE AS b0,
        coalesce(sum(standard_cost) FILTER (year(order_date) = 2025), 0)::DOUBLE AS b1
    FROM (SELECT *, qty * CASE WHEN base_cost > 0 THEN base_cost ELSE cogs END AS standard_cost FROM sales)
    WHERE year(order_date) IN (2024, 2025)
    GROUP BY 1, 2
),
terms AS (
    SELECT
        *,
        s0 - c0 AS margin_before,
        s1 - c1 AS margin_now,
        CASE WHEN b0 = 0 THEN 1 ELSE c0 / b0 END AS k,
        sum(q1) OVER () / sum(q0) OVER () AS g
    FROM cells
),
effects AS (
    SELECT
        *,
        CASE WHEN q0 = 0 THEN 0 ELSE (g - 1) * margin_before END AS volume_effect,
        CASE WHEN q0 = 0 THEN margin_now ELSE (q1 / q0 - g) * margin_before END AS mix_effect,
        CASE WHEN q0 = 0 THEN 0 ELSE s1 - q1 * s0 / q0 END AS price_effect,
        CASE WHEN q0 = 0 THEN 0 ELSE q1 * c0 / q0 - b1 * k END AS cost_effect,
        CASE WHEN q0 = 0 THEN 0 ELSE b1 * k - c1 END AS yield_effect
    FROM terms
)
SELECT
    product_family,
    region_name,
    if(abs(margin_before) < 0.001, 0, margin_before) AS margin_before,
    if(abs(volume_effect) < 0.001, 0, volume_effect) AS volume_effect,
    if(abs(mix_effect) < 0.001, 0, mix_effect) AS mix_effect,
    if(abs(price_effect) < 0.001, 0, price_effect) AS price_effect,
    if(abs(cost_effect) < 0.001, 0, cost_effect) AS cost_effect,
    if(abs(yield_effect) < 0.001, 0, yield_effect) AS yield_effect,
    if(abs(margin_now) < 0.001, 0, margin_now) AS margin_now
FROM effects
