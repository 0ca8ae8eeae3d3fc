SELECT product_id, region_id, make_date(2026, month_of_year, 1) AS ds, level * seasonal AS yhat
FROM demand_model
WHERE month_of_year IN (2, 3, 4)
