WITH shifts AS (
    SELECT mill_name, shift, count(*) AS runs, coalesce(sum(qty_produced), 0)::BIGINT AS units_produced
    FROM fact_production
    LEFT JOIN dim_mill USING (mill_id)
    GROUP BY 1, 2
)
SELECT *, units_produced / nullif(sum(units_produced) OVER (PARTITION BY mill_name), 0) AS share_of_mill
FROM shifts
