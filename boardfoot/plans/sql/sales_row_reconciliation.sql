WITH judged AS (
    SELECT
        CASE
            WHEN NOT coalesce(qty > 0 AND net_price >= 0 AND cogs >= 0, false) THEN 'failed_expectation'
            WHEN c.date IS NULL THEN 'no_order_date'
            WHEN c.date < DATE '2024-01-01' THEN 'before_window'
            ELSE 'reported'
        END AS outcome,
        f.*
    FROM fact_sales f
    LEFT JOIN dim_calendar c ON c.date_key = f.order_date_key
)
SELECT
    outcome,
    count(order_line_id) AS row_count,
    coalesce(sum(qty), 0)::BIGINT AS units,
    coalesce(sum(net_price * qty), 0) AS net_sales
FROM (VALUES ('failed_expectation'), ('no_order_date'), ('before_window'), ('reported')) o (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
