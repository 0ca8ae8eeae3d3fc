SELECT date_key, mill_name, product_id, shift, qty_produced, qty_input
FROM fact_production
LEFT JOIN dim_mill USING (mill_id)
