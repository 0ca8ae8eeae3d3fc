SELECT
    m.mill_id,
    m.mill_name,
    yield_baseline_pct,
    count(order_line_id) AS order_lines,
    sum(base_cost * qty) / nullif(sum(line_cogs), 0) AS implied_yield_pct,
    implied_yield_pct - yield_baseline_pct AS yield_gap
FROM dim_mill m
LEFT JOIN governed_sales s ON s.mill_id = m.mill_id AND s.base_cost > 0
GROUP BY 1, 2, 3
