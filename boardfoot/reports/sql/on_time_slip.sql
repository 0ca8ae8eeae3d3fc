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
    region_name,
    mill_name,
    lines_before,
    lines_now,
    punctual_before / lines_before AS on_time_before,
    punctual_now / lines_now AS on_time_now,
    punctual_now / lines_now - punctual_before / lines_before AS on_time_change
FROM slipped
