WITH valid_lines AS (
    -- Raw order lines that meet the expectation, with their date keys read as dates.
    SELECT
        *,
        CASE WHEN order_date_key BETWEEN 10000000 AND 99999999
            THEN try_strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE END AS order_day,
        CASE WHEN ship_date_key BETWEEN 10000000 AND 99999999
            THEN try_strptime(ship_date_key::VARCHAR, '%Y%m%d')::DATE END AS ship_day
    FROM fact_sales
    WHERE qty > 0 AND net_price >= 0 AND cogs >= 0
),
products AS (
    SELECT * EXCLUDE (landed_at) FROM dim_product WHERE sku IS NOT NULL
),
sales AS (
    -- Valid lines with all their attributes and amounts.
    SELECT
        l.*,
        c.date AS order_date,
        date_trunc('month', c.date)::DATE AS order_month,
        region_name,
        channel_name,
        mill_name,
        sku,
        family AS product_family,
        grade,
        base_cost,
        net_price * qty AS line_sales,
        cogs * qty AS line_cogs
    FROM valid_lines l
    LEFT JOIN dim_calendar c ON c.date_key = l.order_date_key
    LEFT JOIN dim_region r ON r.region_id = l.region_id
    LEFT JOIN dim_channel h ON h.channel_id = l.channel_id
    LEFT JOIN dim_mill m ON m.mill_id = l.mill_id
    LEFT JOIN products p ON p.product_id = l.product_id
),
governed_sales AS (
    SELECT * FROM sales WHERE order_date >= DATE '2024-01-01'
),
old_snapshot AS (
    -- Each line's latest version as of mid-2025, if that is valid.
    SELECT * FROM (
        SELECT * FROM fact_sales WHERE landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
    ) WHERE qty > 0 AND net_price >= 0 AND cogs >= 0
),
new_snapshot AS (
    SELECT * FROM (
        SELECT * FROM fact_sales
        QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
    ) WHERE qty > 0 AND net_price >= 0 AND cogs >= 0
),
lead_times AS (
    SELECT
        carrier,
        count(lead_time_days) AS timed_shipments,
        min(lead_time_days) AS lead_min,
        quantile_cont(lead_time_days, 0.25) AS lead_q1,
        quantile_cont(lead_time_days, 0.5) AS lead_median,
        quantile_cont(lead_time_days, 0.75) AS lead_q3,
        max(lead_time_days) AS lead_max
    FROM fact_logistics
    GROUP BY carrier
),
demand AS (
    SELECT product_id, region_id, date_trunc('month', order_day)::DATE AS ds, sum(qty)::DOUBLE AS y
    FROM valid_lines
    WHERE product_id IS NOT NULL AND region_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ALL
),
demand_model AS (
    -- Twelve rows per series.
    SELECT
        product_id,
        region_id,
        month_of_year::INT AS month_of_year,
        observations,
        level,
        CASE WHEN observations < 18 THEN 1 ELSE coalesce(factor, 1) END AS seasonal
    FROM (
        SELECT *, unnest(range(1, 13)) AS month_of_year
        FROM (
            SELECT
                product_id,
                region_id,
                count(*) AS observations,
                CASE WHEN count(*) < 18 THEN avg(y) ELSE list_avg(list(y ORDER BY ds DESC)[1:12]) END AS level
            FROM demand
            GROUP BY product_id, region_id
        )
    )
    LEFT JOIN (
        SELECT
            product_id,
            region_id,
            month(ds) AS month_of_year,
            avg(y) / avg(avg(y)) OVER (PARTITION BY product_id, region_id) AS factor
        FROM demand
        GROUP BY product_id, region_id, month(ds)
    ) USING (product_id, region_id, month_of_year)
)
