WITH yields AS (
    SELECT mill_name, quarter, sum(qty_produced) / nullif(sum(qty_input), 0) AS yield
    FROM fact_production
    JOIN dim_calendar USING (date_key)
    LEFT JOIN dim_mill USING (mill_id)
    WHERE year = 2025 AND quarter >= 3 AND qty_produced IS NOT NULL AND qty_input IS NOT NULL
    GROUP BY 1, 2
),
margins AS (
    SELECT
        mill_name,
        quarter(order_date) AS quarter,
        coalesce(1 - sum(line_cogs) / nullif(sum(line_sales), 0), 0) AS margin
    FROM sales
    WHERE year(order_date) = 2025 AND quarter(order_date) >= 3
    GROUP BY 1, 2
),
mills AS (
    SELECT
        mill_name,
        max(yield) FILTER (quarter = 3) AS yield_before,
        max(yield) FILTER (quarter = 4) AS yield_now,
        yield_now - yield_before AS yield_change,
        max(margin) FILTER (quarter = 3) AS margin_before,
        max(margin) FILTER (quarter = 4) AS margin_now,
        margin_now - margin_before AS margin_change
    FROM (SELECT * FROM yields UNION ALL BY NAME SELECT * FROM margins)
    GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY yield_change DESC NULLS LAST, mill_name NULLS LAST)::INT AS position
FROM mills
