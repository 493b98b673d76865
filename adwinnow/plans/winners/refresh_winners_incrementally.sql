-- uses: import_rows, rows_before_december, highest_winner_level
WITH earlier AS (
    WITH ad_daily AS (FROM rows_before_december) FROM {highest_winner_level}
)
SELECT ad_name, coalesce(earlier.level_num, 0) AS old_level,
       coalesce(later.level_num, 0) AS new_level,
       earlier.achieved_date AS old_date, later.achieved_date AS new_date,
       later.spend_at_level AS new_spend,
       CASE WHEN new_level > old_level THEN if(old_level = 0, 'new_winner', 'promoted')
            WHEN new_level < old_level THEN if(new_level = 0, 'revoked', 'lowered')
            ELSE if(old_date IS DISTINCT FROM new_date, 'redated', 'unchanged') END AS change
FROM (SELECT DISTINCT ad_name FROM import_rows WHERE launched AND synced_at >= '2025-12-01')
LEFT JOIN earlier USING (ad_name)
LEFT JOIN highest_winner_level AS later USING (ad_name)
WHERE ad_name IS NOT NULL
