WITH judged AS (
    SELECT
        mill_id,
        CASE
            WHEN order_day IS NULL OR ship_day IS NULL THEN 'undated'
            WHEN on_time_flag IS NULL OR on_time_flag NOT IN (0, 1) THEN 'bad_flag'
            WHEN on_time_flag = 1 AND ship_day > order_day THEN 'wrongly_on_time'
            WHEN on_time_flag = 0 AND ship_day <= order_day THEN 'wrongly_late'
            ELSE 'consistent'
        END AS finding
    FROM valid_lines
)
SELECT
    mill_id,
    count(*) AS order_lines,
    count(*) FILTER (finding = 'undated') AS undated,
    count(*) FILTER (finding = 'bad_flag') AS bad_flag,
    count(*) FILTER (finding = 'wrongly_on_time') AS wrongly_on_time,
    count(*) FILTER (finding = 'wrongly_late') AS wrongly_late,
    count(*) FILTER (finding = 'consistent') AS consistent
FROM judged
GROUP BY mill_id
