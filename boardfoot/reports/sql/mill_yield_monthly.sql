SELECT
    mill_name,
    date_trunc('month', date)::DATE AS month_start,
    sum(qty_produced)::BIGINT AS units_produced,
    sum(qty_input)::BIGINT AS units_input,
    sum(qty_produced) / nullif(sum(qty_input), 0) AS yield_pct
FROM fact_production
JOIN dim_calendar USING (date_key)
LEFT JOIN dim_mill USING (mill_id)
WHERE qty_produced IS NOT NULL AND qty_input IS NOT NULL
GROUP BY 1, 2
