SELECT date_trunc('month', order_day)::DATE AS ds, product_id, region_id, sum(qty)::DOUBLE AS y
FROM valid_lines
GROUP BY 1, 2, 3
