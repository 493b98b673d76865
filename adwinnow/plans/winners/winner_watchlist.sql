-- uses: running_totals, highest_winner_level
WITH totals AS (
    SELECT ad_name, coalesce(max(level_num), 0) AS level_num,
           coalesce(sum(spend), 0) AS spend, coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(spend) FILTER (recent), 0) AS recent_spend,
           coalesce(sum(revenue) FILTER (recent), 0) AS recent_revenue
    FROM (SELECT *, date BETWEEN '2025-12-18' AND '2025-12-31' AS recent FROM running_totals)
    LEFT JOIN highest_winner_level USING (ad_name)
    GROUP BY ad_name
)
SELECT * EXCLUDE (next_floor),
       if(level_num < 3, greatest(next_floor - spend, 0), NULL) AS spend_to_next,
       CASE WHEN level_num > 0 AND 10 * recent_revenue < 16 * recent_spend THEN 'fading'
            WHEN 10 * spend >= 8 * next_floor AND 10 * revenue >= 16 * spend THEN 'close'
            WHEN level_num > 0 THEN 'holding' ELSE 'testing' END AS advice
FROM (SELECT *, [1000, 5000, 20000][level_num + 1] AS next_floor FROM totals)
WHERE ad_name IS NOT NULL AND recent_spend > 0
