WITH used AS (
    SELECT try_strptime(key::VARCHAR, '%Y%m%d') AS day
    FROM (SELECT unnest([order_date_key, ship_date_key]) AS key FROM fact_sales)
    WHERE key BETWEEN 10000000 AND 99999999
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM used
)
SELECT
    strftime(date, '%Y%m%d')::BIGINT AS date_key,
    date,
    year(date) AS year,
    quarter(date) AS quarter,
    month(date) AS month,
    day(date) AS day,
    date = last_day(date) AS is_month_end
FROM days
