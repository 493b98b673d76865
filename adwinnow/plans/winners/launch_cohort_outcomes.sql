-- uses: running_totals, winner_milestones
WITH launches AS (
    SELECT ad_name, min(date) AS launch, sum(spend) AS spend
    FROM running_totals
    WHERE ad_name IS NOT NULL
    GROUP BY ad_name
), names AS (
    SELECT ad_name, launch, spend, max(level_num) AS top_level,
           if(count(level_num) > count(achieved_date), 0, min(achieved_date) - launch) AS waited
    FROM launches LEFT JOIN winner_milestones USING (ad_name)
    WHERE launch IS NOT NULL
    GROUP BY ad_name, launch, spend
)
SELECT date_trunc('month', launch)::DATE AS launch_month, count(*) AS launched,
       count(top_level) AS winners, count(*) FILTER (waited < 7) AS won_in_7_days,
       count(*) FILTER (waited < 30) AS won_in_30_days,
       count(*) FILTER (top_level = 3) AS level_3_winners,
       median(waited::DOUBLE) AS median_days_to_win,
       coalesce(sum(spend) FILTER (top_level IS NULL), 0) AS spend_on_others
FROM names
GROUP BY ALL
