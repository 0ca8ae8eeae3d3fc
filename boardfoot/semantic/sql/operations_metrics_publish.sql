WITH facts AS (
    SELECT
        order_date AS day, mill_name, product_family, region_name, true AS is_line,
        qty, CASE WHEN ship_day <= order_date + 3 THEN qty ELSE 0 END AS filled, line_cogs
    FROM governed_sales
    UNION ALL BY NAME
    SELECT date AS day, mill_name, family AS product_family, qty_on_hand * base_cost AS stock
    FROM fact_inventory JOIN dim_calendar USING (date_key) JOIN products USING (product_id)
    LEFT JOIN dim_mill USING (mill_id)
    WHERE date >= DATE '2024-01-01' AND qty_on_hand IS NOT NULL AND base_cost IS NOT NULL
    UNION ALL BY NAME
    SELECT date AS day, mill_name, family AS product_family, qty_produced, qty_input
    FROM fact_production JOIN dim_calendar USING (date_key) LEFT JOIN products USING (product_id)
    LEFT JOIN dim_mill USING (mill_id)
    WHERE date >= DATE '2024-01-01' AND qty_produced IS NOT NULL AND qty_input IS NOT NULL
),
cuts AS (
    SELECT 'month' AS dimension, strftime(day, '%Y-%m') AS value, * FROM facts
    UNION ALL SELECT 'mill_name', mill_name, * FROM facts
    UNION ALL SELECT 'product_family', product_family, * FROM facts
    UNION ALL SELECT 'region_name', region_name, * FROM facts WHERE is_line
),
mills AS (
    SELECT
        dimension, value, sum(qty) AS qty, sum(filled) AS filled, sum(line_cogs) AS cost,
        sum(stock) / count(DISTINCT day) FILTER (stock IS NOT NULL) AS stock,
        sum(qty_produced) AS produced, sum(qty_input) AS fed_in
    FROM cuts
    GROUP BY dimension, value, mill_name
)
SELECT
    dimension,
    value,
    sum(filled) / sum(qty) AS fill_rate,
    coalesce(sum(cost), 0) AS cogs_total,
    sum(stock) AS avg_stock_value,
    CASE WHEN sum(stock) > 0 THEN coalesce(sum(cost), 0) / sum(stock) END AS turns,
    CASE WHEN sum(fed_in) > 0 THEN sum(produced) / sum(fed_in) END AS yield_pct
FROM mills
GROUP BY 1, 2
