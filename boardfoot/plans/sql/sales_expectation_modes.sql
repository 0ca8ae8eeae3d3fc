WITH counts AS (
    SELECT count(*) AS total, count(*) - count(*) FILTER (qty > 0 AND net_price >= 0 AND cogs >= 0) AS bad
    FROM fact_sales
)
SELECT 'warn' AS mode, true AS succeeded, bad AS violations, total AS rows_written, 0::BIGINT AS rows_quarantined
FROM counts
UNION ALL SELECT 'drop', true, bad, total - bad, 0 FROM counts
UNION ALL SELECT 'quarantine', true, bad, total - bad, bad FROM counts
UNION ALL SELECT 'fail', bad = 0, bad, CASE WHEN bad = 0 THEN total ELSE 0 END, 0 FROM counts
