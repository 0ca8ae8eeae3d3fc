WITH counts (rule, total, passed, null_rows) AS (
    SELECT
        'qty_positive',
        count(*),
        count(*) FILTER (qty > 0),
        count(*) FILTER (qty IS NULL)
    FROM fact_sales
    UNION ALL
    SELECT
        'net_price_not_negative',
        count(*),
        count(*) FILTER (net_price >= 0),
        count(*) FILTER (net_price IS NULL)
    FROM fact_sales
    UNION ALL
    SELECT
        'cogs_not_negative',
        count(*),
        count(*) FILTER (cogs >= 0),
        count(*) FILTER (cogs IS NULL)
    FROM fact_sales
    UNION ALL
    SELECT
        'valid_values',
        count(*),
        count(*) FILTER (qty > 0 AND net_price >= 0 AND cogs >= 0),
        count(*) FILTER (qty IS NULL OR net_price IS NULL OR cogs IS NULL)
    FROM fact_sales
)
SELECT
    rule,
    passed,
    total - passed AS failed,
    null_rows,
    CASE WHEN total = 0 THEN 0 ELSE (total - passed) / total END AS failed_share
FROM counts
