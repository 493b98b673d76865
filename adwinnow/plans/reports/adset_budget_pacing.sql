WITH days AS (
    SELECT adset_id, date, coalesce(sum(spend), 0) AS spend
    FROM ad_daily
    WHERE adset_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, daily_budget, status,
       if(daily_budget > 0, spend / daily_budget, NULL) AS utilisation,
       CASE WHEN synced_at IS NULL THEN 'no_snapshot' WHEN utilisation IS NULL THEN 'no_budget'
            WHEN spend > daily_budget THEN 'over' WHEN 2 * spend < daily_budget THEN 'under'
            ELSE 'on_pace' END AS pacing
FROM days ASOF LEFT JOIN adsets
    ON adsets.adset_id = days.adset_id AND (date + 1)::TIMESTAMP > synced_at
