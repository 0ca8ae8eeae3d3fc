SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN qty IS NULL OR qty <= 0 THEN 'qty_positive' END,
        CASE WHEN net_price IS NULL OR net_price < 0 THEN 'net_price_not_negative' END,
        CASE WHEN cogs IS NULL OR cogs < 0 THEN 'cogs_not_negative' END
    ) AS failed_rules
FROM fact_sales
WHERE NOT coalesce(qty > 0 AND net_price >= 0 AND cogs >= 0, false)
