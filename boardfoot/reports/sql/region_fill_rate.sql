SELECT
    region_name,
    sum(qty)::BIGINT AS units_ordered,
    coalesce(sum(qty) FILTER (ship_day <= order_date + 3), 0)::BIGINT AS units_filled,
    coalesce(sum(qty) FILTER (ship_day <= order_date + 3), 0) / sum(qty) AS fill_rate
FROM governed_sales
GROUP BY 1
