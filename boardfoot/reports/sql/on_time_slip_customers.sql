WITH lanes AS (
    SELECT
        region_name,
        mill_name,
        count(*) FILTER (month(order_date) = 11) AS lines_before,
        count(*) FILTER (month(order_date) = 12) AS lines_now,
        count(*) FILTER (month(order_date) = 11 AND on_time_flag = 1) AS punctual_before,
        count(*) FILTER (month(order_date) = 12 AND on_time_flag = 1) AS punctual_now
    FROM sales
    WHERE order_month IN (DATE '2025-11-01', DATE '2025-12-01')
    GROUP BY 1, 2
),
slipped AS (
    SELECT * FROM lanes WHERE punctual_now * lines_before < punctual_before * lines_now
)
SELECT
    customer_id,
    count(*) AS late_lines,
    sum(qty)::BIGINT AS late_units,
    row_number() OVER (ORDER BY count(*) DESC, sum(qty) DESC, customer_id) AS position
FROM sales s
JOIN slipped l ON l.region_name IS NOT DISTINCT FROM s.region_name AND l.mill_name IS NOT DISTINCT FROM s.mill_name
WHERE order_month = DATE '2025-12-01' AND on_time_flag IS DISTINCT FROM 1 AND customer_id IS NOT NULL
GROUP BY customer_id
