SELECT
    mill_name,
    date AS stock_date,
    count(DISTINCT product_id) AS products,
    sum(qty_on_hand)::BIGINT AS units_on_hand,
    sum(qty_on_hand * base_cost) AS stock_value
FROM fact_inventory
LEFT JOIN dim_calendar USING (date_key)
LEFT JOIN dim_mill USING (mill_id)
LEFT JOIN products USING (product_id)
GROUP BY 1, 2
