WITH wanted AS (
    SELECT product_id, sum(level * seasonal) AS units
    FROM demand_model
    JOIN dim_region USING (region_id)
    WHERE region_name = 'Southeast' AND month_of_year = 2
    GROUP BY 1
),
latest_counts AS (
    SELECT product_id, qty_on_hand
    FROM fact_inventory
    JOIN dim_calendar USING (date_key)
    WHERE mill_id IS NOT NULL AND qty_on_hand IS NOT NULL AND date <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY product_id, mill_id ORDER BY date DESC, qty_on_hand DESC) = 1
),
stock AS (
    SELECT product_id, sum(qty_on_hand) AS units FROM latest_counts GROUP BY 1
)
SELECT
    product_id,
    coalesce(wanted.units, 0) AS forecast_units,
    coalesce(stock.units, 0)::BIGINT AS units_on_hand,
    units_on_hand / nullif(forecast_units, 0) AS cover_months
FROM products
LEFT JOIN wanted USING (product_id)
LEFT JOIN stock USING (product_id)
WHERE family = 'OSB'
