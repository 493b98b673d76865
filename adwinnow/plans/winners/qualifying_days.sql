-- uses: running_totals
SELECT ad_name,
       1 + (lifetime_spend >= 5000)::BIGINT + (lifetime_spend >= 20000)::BIGINT AS level_num,
       format('Level {} Winner', level_num) AS winner_type, achieved_date: date,
       spend_at_level: lifetime_spend, revenue_at_level: lifetime_revenue,
       conversions_at_level: lifetime_conversions, roas_at_level: lifetime_revenue / lifetime_spend
FROM running_totals
WHERE ad_name IS NOT NULL AND lifetime_spend >= 1000
    AND 10 * lifetime_revenue >= 16 * lifetime_spend
