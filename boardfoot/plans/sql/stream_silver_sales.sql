SELECT
    make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS dropped_rows,
    coalesce(sum(qty) FILTER (kept), 0)::BIGINT AS kept_units
FROM (SELECT *, coalesce(qty > 0 AND net_price >= 0 AND cogs >= 0, false) AS kept FROM fact_sales)
GROUP BY 1
