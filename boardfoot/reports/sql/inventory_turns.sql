WITH sold AS (
    SELECT mill_name, sum(line_cogs) AS cost FROM sales WHERE year(order_date) = 2025 GROUP BY 1
),
stock AS (
    SELECT
        mill_name,
        count(DISTINCT date_key) AS days,
        sum(qty_on_hand * base_cost) / count(DISTINCT date_key) AS avg_stock_value
    FROM fact_inventory
    JOIN dim_calendar USING (date_key)
    JOIN products USING (product_id)
    LEFT JOIN dim_mill USING (mill_id)
    WHERE year = 2025 AND qty_on_hand IS NOT NULL AND base_cost IS NOT NULL
    GROUP BY 1
)
SELECT
    coalesce(sold.mill_name, stock.mill_name) AS mill_name,
    coalesce(cost, 0) AS cogs_total,
    coalesce(days, 0) AS stock_days,
    avg_stock_value,
    CASE WHEN avg_stock_value > 0 THEN coalesce(cost, 0) / avg_stock_value END AS turns
FROM sold
FULL JOIN stock ON sold.mill_name IS NOT DISTINCT FROM stock.mill_name
