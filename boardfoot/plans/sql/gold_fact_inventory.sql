SELECT date_key, mill_name, product_id, qty_on_hand
FROM fact_inventory
LEFT JOIN dim_mill USING (mill_id)
