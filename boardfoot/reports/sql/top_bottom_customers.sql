WITH totals AS (
    SELECT customer_id, round(sum(line_sales::DECIMAL(38, 6)), 2)::DOUBLE AS net_sales FROM sales GROUP BY 1
),
ranked AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY net_sales DESC, customer_id NULLS LAST) AS place, *
    FROM totals
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY net_sales, customer_id NULLS LAST), * FROM totals
)
SELECT side, place::INT AS position, customer_id, net_sales FROM ranked WHERE place <= 20
