SELECT
    date_trunc('month', c.date)::DATE AS order_month,
    region_id,
    count(*) FILTER (is_new) AS order_lines,
    (sum(qty) FILTER (is_new))::BIGINT AS units,
    round(sum((net_price * qty)::DECIMAL(38, 6)) FILTER (is_new), 2)::DOUBLE AS net_sales,
    count(*) FILTER (NOT is_new) AS lines_before
FROM (SELECT *, false AS is_new FROM old_snapshot UNION ALL SELECT *, true FROM new_snapshot) s
LEFT JOIN dim_calendar c ON c.date_key = s.order_date_key
GROUP BY 1, 2
HAVING count(*) FILTER (is_new) > 0
