WITH profiles AS (
    SELECT 'fact_sales' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM fact_sales
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'fact_inventory' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM fact_inventory
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'fact_production' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM fact_production
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'fact_logistics' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM fact_logistics
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'dim_product' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM dim_product
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'dim_region' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM dim_region
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'dim_channel' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM dim_channel
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'dim_mill' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM dim_mill
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'dim_customer' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM dim_customer
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'dim_calendar' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} AS '\0'
            FROM dim_calendar
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
)
SELECT
    table_name,
    column_name,
    replace(lower(split_part(profile.type, ' ', 1)), 'varchar', 'string') AS data_type,
    profile.total AS row_count,
    profile.total - profile.filled AS null_count
FROM profiles
